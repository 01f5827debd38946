"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this package. `queries` applies each operator to a data folder.
"""

from epiloom.session import register_module_by_value

register_module_by_value(__name__)
