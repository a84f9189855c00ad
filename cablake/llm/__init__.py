"""Operators that prepare text for training language models.

Each module is one operator over DataFrames of documents, pages or messages;
`cablake.llm.queries` applies them to stored tables.
"""
