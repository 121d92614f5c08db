"""Preparation of training text for language models, as Spark jobs over document tables.

One module per operator; ``jobs`` binds each operator to a folder of tables.
Nothing outside this subpackage imports it.
"""
