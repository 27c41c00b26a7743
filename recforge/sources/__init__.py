"""Readers: rating exports, behaviour-log directories, the rating topic and saved models."""
