"""Tests for the training-data operators. All texts, vectors and chats defined here are synthetic."""
