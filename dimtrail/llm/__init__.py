"""Operators that prepare text, vectors, web pages and chats for training language models."""
