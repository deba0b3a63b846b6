"""Operators that turn raw documents and web pages into training data for language models.

Documents are rows with a `doc_id` and a `text`. All operators handle edge cases the same way:

- Null text is treated as an empty string, and empty input produces empty output.
- There is one output row per input row. Rows with the same id and text count as one document and get the same result.
- Ids may be null or shared by different texts. Where order matters, null ids sort last.
- Other columns are never read, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
