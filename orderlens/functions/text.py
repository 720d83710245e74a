"""Normal forms of free text such as country and company names.

A text's normal form is its Unicode NFC composition with outer white space
removed, inner runs of white space made one blank, and case folded. Texts with
equal normal forms name the same thing. Spark has no built-in Unicode
normalisation, so the form is a vectorised pandas UDF (Arrow batches); callers
that key on it apply it to distinct spellings first, which keeps the Python work
proportional to the vocabulary rather than the row count.
"""

import re
import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from pyspark import cloudpickle

# Ship this module's code with the UDF so executors need not have the package
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INNER_SPACE = re.compile(r"\s+")


def normal_form_text(value: str | None) -> str | None:
    """The normal form of one text; None stays None."""
    if value is None:
        return None
    composed = unicodedata.normalize("NFC", value)
    return _INNER_SPACE.sub(" ", composed.strip()).casefold()


@pandas_udf(StringType())
def _normal_form(values: pd.Series) -> pd.Series:
    return values.map(normal_form_text, na_action="ignore")


def normal_form(column: Column | str) -> Column:
    """Column expression giving the normal form of a string column."""
    return _normal_form(F.col(column) if isinstance(column, str) else column)
