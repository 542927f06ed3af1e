"""Pairs each job with its reference SQL, for the parametrised comparison tests."""

from casebook.streaming import  events


def pairs(module, sql_module):
    """(name, job, sql) for every ``<NAME>_SQL`` constant with a job of the same name."""
    out = []
    for attr in sorted(dir(sql_module)):
        if attr.endswith("_SQL") and not attr.startswith("_"):
            name = attr[: -len("_SQL")].lower()
            out.append((name, getattr(module, name), getattr(sql_module, attr)))
    return out
