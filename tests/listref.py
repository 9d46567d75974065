"""Brute-force reference for list-like catalog text, written with Python literals."""

from __future__ import annotations

import ast
import json


def _items(val):
    out = []
    for item in val:
        if item is None:
            out.append(None)
        elif isinstance(item, str):
            out.append(item)
        else:
            out.append(str(item))
    return out


def parse_list_reference(x):
    if x is None:
        return []
    s = x.strip()
    for loader in (ast.literal_eval, json.loads):
        try:
            val = loader(s)
        except Exception:
            continue
        if isinstance(val, (list, tuple)):
            return _items(val)
    if s.startswith("[") and s.endswith("]"):
        inner = s[1:-1]
        if not inner.strip():
            return []
        return [piece.strip().strip("'\"") for piece in inner.split(",")]
    return [s]
