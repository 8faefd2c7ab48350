"""Code generation workaround for very wide projections."""

from __future__ import annotations


def without_codegen_sql(expression: str) -> str:
    """Wrap a SQL expression in a no-op that disables whole-stage codegen for its projection.

    A projection over all tables' columns would be fused into a single method that is too large
    for the JVM to JIT-compile, and would run about four times slower. A projection containing a
    lambda is split into many short methods instead. Wrap a cheap expression, as it is interpreted.
    """
    return f"transform(array({expression}), same -> same)[0]"
