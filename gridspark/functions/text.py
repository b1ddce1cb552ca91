"""Keyword tagging and sanitising of chat text as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Topics of a question and their keywords, checked in this order; the first
# topic with any keyword contained in the lower-cased text wins.
TOPIC_KEYWORDS = {
    "carga": ["carga", "consumo", "demanda", "mw", "energia"],
    "cmo": ["cmo", "pld", "preço", "custo", "marginal"],
    "bandeira": ["bandeira", "tarifária", "tarifa", "adicional"],
    "geracao": ["geração", "produção", "usina", "solar", "eólica", "hidrelétrica"],
    "reservatorio": ["reservatório", "água", "nível", "armazenamento"],
    "intercambio": ["intercâmbio", "transferência", "fluxo", "troca"],
}

# Period words and the period they name, checked in this order.
PERIOD_WORDS = [
    ("hoje", "today"),
    ("ontem", "yesterday"),
    ("semana", "week"),
    ("mês", "month"),
    ("ano", "year"),
    ("última", "last"),
    ("últimos", "last"),
]

# Region words and the region they name; every word found adds its region.
REGION_WORDS = [
    ("sudeste", "Sudeste/CO"),
    ("se/co", "Sudeste/CO"),
    ("sul", "Sul"),
    ("nordeste", "Nordeste"),
    ("ne", "Nordeste"),
    ("norte", "Norte"),
]

# Characters removed from user text before it is used anywhere.
UNSAFE_CHARACTERS = "<>\"'%;()&+"
MAX_TEXT_CHARS = 5000


def _contains_any(text: Column, words) -> Column:
    cond = None
    for w in words:
        c = text.contains(w)
        cond = c if cond is None else (cond | c)
    return cond


def intent(text: Column) -> Column:
    """First topic with any keyword as a substring of the lower-cased text."""
    low = F.lower(text)
    out = None
    for topic, words in TOPIC_KEYWORDS.items():
        cond = _contains_any(low, words)
        out = F.when(cond, topic) if out is None else out.when(cond, topic)
    return out


def period(text: Column) -> Column:
    low = F.lower(text)
    out = None
    for word, name in PERIOD_WORDS:
        cond = low.contains(word)
        out = F.when(cond, name) if out is None else out.when(cond, name)
    return out


def regions(text: Column) -> Column:
    """Region of every region word found, in word order (repeats kept)."""
    low = F.lower(text)
    found = F.array(*[F.when(low.contains(w), F.lit(r)) for w, r in REGION_WORDS])
    return F.filter(found, lambda x: x.isNotNull())


def strip_outer_space(text: Column) -> Column:
    """Remove leading and trailing (Unicode) white space."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def sanitise(text: Column, max_chars: int = MAX_TEXT_CHARS) -> Column:
    """Drop unsafe characters, strip outer white space, keep the first ``max_chars`` characters."""
    pattern = "[" + "".join("\\" + c for c in UNSAFE_CHARACTERS) + "]"
    return F.substring(strip_outer_space(F.regexp_replace(text, pattern, "")), 1, max_chars)
