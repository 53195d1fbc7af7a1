"""Filling parameters into the reference SQL kept beside each query."""

from __future__ import annotations


def fill(template: str, **params: object) -> str:
    """Replace each `{name}` in a SQL template with its parameter's text."""
    out = template
    for name, value in params.items():
        out = out.replace("{" + name + "}", str(value))
    return out
