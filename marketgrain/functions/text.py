"""Label formatting and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketgrain.functions import ColumnOrName

_OUTER_WHITE_SPACE = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"
_START_OF_LETTER_RUN = r"(?<=\P{L})(?=\p{L})"
_WORD_OR_SYMBOL = r"[\p{L}\p{M}\p{N}]+|\p{So}"


def display_label(name: ColumnOrName) -> Column:
    """Turn a machine name into a label: ``3d_print-parts`` gives ``3D Print-Parts``.

    ``initcap`` starts a word only after a space, so the text is cut before every run of letters.
    """
    cleaned = F.regexp_replace(F.translate(name, "_", " "), _OUTER_WHITE_SPACE, "")
    return F.array_join(
        F.transform(
            F.split(cleaned, _START_OF_LETTER_RUN), lambda segment: F.initcap(segment)
        ),
        "",
    )


def words(text: ColumnOrName) -> Column:
    """Tokenize text into case-folded words and emoji. Uppercasing first also folds letters like ``ß``."""
    casefolded = F.lower(F.replace(F.upper(text), F.lit("ẞ"), F.lit("SS")))
    return F.regexp_extract_all(casefolded, F.lit(_WORD_OR_SYMBOL), 0)
