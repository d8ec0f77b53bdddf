"""Individual analysis steps, each exposed as a standalone job over full tables.

They show the effect of a single transformation: which rows a filter keeps, how a column is parsed
or which rows a join drops. Use them to explore a new data delivery or debug an unexpected result.
"""
