"""Comment normal form: NFC, Unicode default lower case, white space collapsed.

Spark has no built-in Unicode normalization, so this runs as a vectorized
pandas UDF. Callers apply it to *distinct* comments only, so its cost grows
with the number of different texts, not with the number of rows.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode White_Space characters.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_WS_RUN = re.compile("[" + re.escape(WHITE_SPACE) + "]+")


def normalize_text(text: str | None) -> str | None:
    if text is None:
        return None
    folded = unicodedata.normalize("NFC", text).lower()
    return _WS_RUN.sub(" ", folded).strip(" ")


@F.pandas_udf(T.StringType())
def normalize_comment(texts: pd.Series) -> pd.Series:
    return texts.map(normalize_text)
