"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, each operator
reads only the columns it names, treats null text as empty, returns one row per input row
(including duplicates), and returns an empty result for empty input.
"""

from gridgauge.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
