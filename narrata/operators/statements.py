"""What a SQL statement reads and calls, taken from Spark's parsed plan.

The plan's nodes and expressions are visited as objects, so text in literals,
comments or long column lists can neither hide a relation nor invent one.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession

# Functions that reach outside SQL by JVM reflection.
REFUSED_FUNCTIONS = {"reflect", "java_method", "try_reflect"}
# Forms that run scripts or build names at run time.
REFUSED_NODES = {"ScriptTransformation", "PlanWithUnresolvedIdentifier", "ExpressionWithUnresolvedIdentifier"}


def _items(seq) -> list:
    return [seq.apply(i) for i in range(seq.size())]


def _kind(node) -> str:
    return node.getClass().getSimpleName()


def statement_uses(spark: SparkSession, sql: str) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Relations that ``sql`` reads, and refused functions or forms that it uses.

    Table functions count as relations (``name()``). Raises what the parser
    raises; nothing runs.
    """
    plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(sql)
    found = list(dict.fromkeys(_plan_uses(plan, frozenset())))
    return tuple(n for kind, n in found if kind == "relation"), tuple(n for kind, n in found if kind == "refused")


def _plan_uses(node, named: frozenset[str]) -> Iterator[tuple[str, str]]:
    """Uses below ``node``; ``named`` are the common table expressions in scope."""
    kind = _kind(node)
    if kind == "UnresolvedWith":
        for relation in _items(node.cteRelations()):
            # Each one sees those before it, and itself only if recursion is allowed.
            name = relation._1().lower()
            yield from _plan_uses(relation._2(), named | {name} if node.allowRecursion() else named)
            named = named | {name}
        yield from _plan_uses(node.child(), named)
        return
    if kind == "UnresolvedRelation":
        parts = _items(node.multipartIdentifier())
        if len(parts) > 1 or parts[0].lower() not in named:
            yield "relation", ".".join(parts)
    elif kind == "UnresolvedTableValuedFunction":
        yield "relation", ".".join(_items(node.name())) + "()"
    elif kind in REFUSED_NODES:
        yield "refused", kind
    for expression in _items(node.expressions()):
        yield from _expression_uses(expression)
    for inner in _items(node.subqueries()):
        yield from _plan_uses(inner, named)
    for child in _items(node.children()):
        yield from _plan_uses(child, named)


def _expression_uses(expression) -> Iterator[tuple[str, str]]:
    kind = _kind(expression)
    if kind in REFUSED_NODES:
        yield "refused", kind
    elif kind == "UnresolvedFunction":
        name = _items(expression.nameParts())[-1].lower()
        if name in REFUSED_FUNCTIONS:
            yield "refused", name
    for child in _items(expression.children()):
        yield from _expression_uses(child)
