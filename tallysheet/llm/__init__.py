"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

Operators take DataFrames and read only the columns they specify, so extra columns never cause name collisions.
Unless documented otherwise, null text is treated as empty, texts are never truncated, every input row produces
one output row (including duplicate rows and rows with a null id), and empty input produces an empty result with
the usual schema.
"""
