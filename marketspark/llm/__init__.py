"""Text-corpus operators: de-duplication, filtering, language labels, personal data, chat formatting and mixing.

Every operator takes and returns DataFrames; `queries` applies them to whole landed tables.
Nothing else in the library imports this package.
"""
