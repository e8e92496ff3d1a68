"""Normalize product, machine and worker names."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftledger.functions.text import replace, trim

# Spanish particles that stay lowercase inside a product name.
PARTICLES = ("de", "del")

# Whitespace to replace with a hyphen in machine names: before a number or a final capital letter.
GAP_BEFORE_NUMBER = r"(?U)(?<=\D)\s++(?=\d)"
GAP_BEFORE_SUFFIX = r"(?U)(?<=[\p{L}\p{N}_])\s++(?=[A-Z]\z)"

_CASED_WORDS_PATTERN = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase} ]+"
_WORD_BREAK = '" '
# Fast path for trimmed names with space-separated words. Explicit character lists are fastest in Java.
_LETTER = f"[{string.ascii_letters}áéíóúüñÁÉÍÓÚÜÑ]"
_SIZE_CHARACTER = f'[{string.digits}/.,"#-]'
_NEEDS_ONLY_INITCAP = rf"\A(?! )(?:{_LETTER}*+{_SIZE_CHARACTER}*+(?: |\z))*+\z(?<! )"
_NEEDS_NO_HYPHEN = r"(?U)\A\S++(?: \p{L}\S++)*+\z"


def normalize_product(cell: Column) -> Column:
    """Trim, remove inch marks and title-case: 'EJE DE ACERO m6x25' becomes 'Eje de Acero M6X25'.

    `initcap` only treats spaces as word boundaries, but here any uncased character ends a word.
    Letter sequences are therefore prefixed with a temporary marker. The marker contains a quote,
    so it cannot occur in a name once inch marks are removed.
    """
    unquoted = replace(trim(cell), '"')
    name = replace(
        F.initcap(F.regexp_replace(unquoted, _CASED_WORDS_PATTERN, _WORD_BREAK + "$0")),
        _WORD_BREAK,
    )
    name = F.when(
        cell.rlike(_NEEDS_ONLY_INITCAP), F.initcap(replace(cell, '"'))
    ).otherwise(name)
    for particle in PARTICLES:
        name = replace(name, f" {particle.capitalize()} ", f" {particle} ")
    return name


def normalize_machine(cell: Column) -> Column:
    """Trim and hyphenate, preserving case: 'VMC 07 B' becomes 'VMC-07-B'."""
    hyphenated = F.regexp_replace(
        trim(cell), f"{GAP_BEFORE_NUMBER}|{GAP_BEFORE_SUFFIX}", "-"
    )
    return F.when(cell.rlike(_NEEDS_NO_HYPHEN), cell).otherwise(hyphenated)


def fold_machine(name: Column) -> Column:
    """Build a match key that ignores case, whitespace and punctuation."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", "")


def fold_worker(name: Column) -> Column:
    """Build a match key that ignores case, accents and extra whitespace."""
    unaccented = F.regexp_replace(_lower_and_strip_accents(name), r"\p{M}+", "")
    return F.trim(F.regexp_replace(unaccented, r"(?U)\s+", " "))


def fold_name(name: Column) -> Column:
    """Build the least strict match key, consisting of unaccented lowercase letters and digits."""
    return F.regexp_replace(_lower_and_strip_accents(name), r"[^\p{L}\p{Nd}]+", "")


def _lower_and_strip_accents(name: Column) -> Column:
    return F.translate(F.lower(name), "áéíóúüñ", "aeiouun")
