"""Operators that prepare training text: language, duplicates, secrets,
licences, benchmark leaks, chats, web pages, vectors, token files, packing."""
