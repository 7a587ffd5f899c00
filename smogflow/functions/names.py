"""Place-name normalization for finding spellings of the same place."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The NFC step runs in Python workers; shipping this module's functions by
# value means executors need no copy of this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _nfc(names: pd.Series) -> pd.Series:
    return names.str.normalize("NFC")


nfc = F.pandas_udf(_nfc, T.StringType())


def normalized_place(name: Column) -> Column:
    """The place name trimmed of spaces, lower-cased and in Unicode NFC form.

    Trimming and case folding run in the JVM; only the composition step
    (decomposed letters such as ``c`` + combining caron into ``č``) runs in an
    Arrow-batched pandas UDF, as Spark has no built-in for it.
    """
    return nfc(F.lower(F.trim(name)))
