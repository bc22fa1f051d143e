"""Outputs: keyed table folders, topics, text files and wide-column stores."""
