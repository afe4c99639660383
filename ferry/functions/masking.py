"""Pseudonyms for personal fields in JSON.

Equal values get equal pseudonyms whatever their case and padding, so tables and
topics can still be joined on them.  Without the secret nobody can tell by trying
which value a pseudonym stands for.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_BLANKS = r"[ \t\n\r]*+"
_KEY = re.compile(f"({_STRING}){_BLANKS}:{_BLANKS}", re.DOTALL)
# A string, or a number or name.
_VALUE = re.compile(rf'{_STRING}|[^\[{{\]}},: \t\n\r"]++', re.DOTALL)
# Up to and with the next bracket outside strings.
_BRACKET = re.compile(rf'(?:[^"\[\]{{}}]++|{_STRING})*+[\[\]{{}}]', re.DOTALL)


@lru_cache
def _unmasked(fields: tuple[str, ...]) -> re.Pattern:
    """JSON up to the next field that has one of these names or a name with escapes."""
    names = "|".join(map(re.escape, fields)) or "(?!)"
    return re.compile(rf'(?:[^"]++|{_STRING}(?!{_BLANKS}:)|"(?!(?:{names})")[^"\\]*+")*+', re.DOTALL)


def pseudonym(value: str, secret: str) -> str:
    """SHA-256 (lower-case hex) of the secret, '|' and the value in lower case without spaces at its ends."""
    return hashlib.sha256(f"{secret}|{value.strip(' ').lower()}".encode("utf-8", "surrogatepass")).hexdigest()


def mask_json(text: str, fields: Iterable[str], secret: str) -> str:
    """Valid JSON with pseudonyms for the strings in ``fields``, at any depth, and null for other values there.

    All other text stays as it is, numbers of any length included.
    """
    names = tuple(fields)
    unmasked, out, done, at = _unmasked(names), [], 0, 0
    while (at := unmasked.match(text, at).end()) < len(text):
        key = _KEY.match(text, at)
        at = key.end()
        if json.loads(key[1], strict=False) not in names:
            continue
        out.append(text[done:at])
        if text[at] in "{[":
            depth = 0
            while True:
                at = _BRACKET.match(text, at).end()
                depth += 1 if text[at - 1] in "{[" else -1
                if not depth:
                    break
            out.append("null")
        else:
            value = _VALUE.match(text, at)
            at = value.end()
            out.append(f'"{pseudonym(json.loads(value[0], strict=False), secret)}"' if value[0][0] == '"' else "null")
        done = at
    return "".join(out) + text[done:] if out else text


def masked(value: Column, fields: Iterable[str], secret: str) -> Column:
    """``mask_json`` of a text column; null stays null.  The secret shows in no plan."""
    names = tuple(fields)

    @F.pandas_udf("string")
    def mask_fields(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: mask_json(text, names, secret), na_action="ignore")

    return mask_fields(value)
