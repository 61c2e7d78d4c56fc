"""Use Spark's parser to check that generated SQL is safe to run unattended and to inspect its structure."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import datetime

from py4j.java_gateway import JavaObject, get_java_class
from pyspark.sql import SparkSession

from wiretone.functions.times import as_utc

# Built-in functions that run arbitrary code or expose details of the environment.
FORBIDDEN_FUNCTIONS = {"reflect", "try_reflect", "java_method", "input_file_name"}
# Plan nodes that run a script, generate rows, or build an identifier that cannot be validated statically.
FORBIDDEN_NODES = {
    "ScriptTransformation",
    "UnresolvedTableValuedFunction",
    "PlanWithUnresolvedIdentifier",
    "ExpressionWithUnresolvedIdentifier",
}
# Current date/time functions, mapped to SQL templates that evaluate them at a fixed timestamp.
CLOCK_FUNCTIONS = {
    "now": "{}",
    "current_timestamp": "{}",
    "current_date": "to_date({})",
    "curdate": "to_date({})",
    "current_time": "to_time(date_format({}, 'HH:mm:ss.SSSSSS'))",
    "localtimestamp": "to_timestamp_ntz({})",
    "unix_timestamp": "unix_timestamp({})",
}
# Clock functions that need no parentheses, keyed by the node they parse to when treated as reserved keywords.
CLOCK_KEYWORD_NODES = {
    "CurrentTimestamp": "current_timestamp",
    "CurrentDate": "current_date",
    "CurrentTime": "current_time",
}


@dataclass(frozen=True)
class CheckedStatement:
    """Validation result, with the clock functions in `sql` pinned to a fixed timestamp.

    `sort_keys` is None if the query is ordered by anything other than plain column names.
    """

    sql: str
    objection: str | None
    has_limit: bool
    sort_keys: list[str] | None
    is_simple: bool


class StatementChecker:
    """Validates that a query reads only `allowed_tables` and calls only safe built-in functions."""

    def __init__(
        self, spark: SparkSession, allowed_tables: Collection[str], as_of: datetime
    ):
        self._parser = spark._jsparkSession.sessionState().sqlParser()
        self._collection = get_java_class(
            getattr(spark._jvm, "scala.collection.Iterable")
        )
        self._product = get_java_class(getattr(spark._jvm, "scala.Product"))
        self._functions = {
            row[0] for row in spark.sql("SHOW SYSTEM FUNCTIONS").collect()
        } - FORBIDDEN_FUNCTIONS
        self._fold_case = (
            str if spark.conf.get("spark.sql.caseSensitive") == "true" else str.lower
        )
        self._tables = frozenset(allowed_tables)
        self._moment = f"TIMESTAMP_LTZ '{as_utc(as_of).isoformat()}'"

    def check(self, statement: str) -> CheckedStatement:
        """Validate one query, raising Spark's `ParseException` if it cannot be parsed.

        A query is simple if it reads a single table and has no OR, LIMIT or OFFSET.
        """
        if "${" in statement:
            return CheckedStatement(
                statement, "It refers to a setting or variable", False, None, False
            )
        plan = self._parser.parseQuery(statement)
        violations, clock_calls, node_types = [], {}, []
        for node_type, node, allowed_tables in self._walk(plan):
            name = _get_node_name(node_type, node)
            node_types.append(node_type)
            if node_type in FORBIDDEN_NODES:
                violations.append(
                    "It runs a script, calls a table function or computes a name"
                )
            elif node_type == "UnresolvedRelation" and (
                "." in name or self._fold_case(name) not in allowed_tables
            ):
                violations.append(f"It reads {name}")
            elif (
                node_type in ("UnresolvedFunction", "UnresolvedGenerator")
                and name.lower() not in self._functions
            ):
                violations.append(f"It calls {name}")
            elif clock_func := _get_clock_function(node_type, node, name.lower()):
                clock_calls[
                    node.origin().startIndex().get(), node.origin().stopIndex().get()
                ] = clock_func
        for (start, stop), clock_func in sorted(clock_calls.items(), reverse=True):
            statement = (
                statement[:start]
                + CLOCK_FUNCTIONS[clock_func].format(self._moment)
                + statement[stop + 1 :]
            )
        root = _unwrap_cte(plan)
        is_simple = node_types.count("UnresolvedRelation") == 1 and not {
            "Or",
            "GlobalLimit",
            "Offset",
        }.intersection(node_types)
        has_limit = root.nodeName() == "GlobalLimit"
        return CheckedStatement(
            statement,
            min(violations, default=None),
            has_limit,
            _sort_keys(root),
            is_simple,
        )

    def _walk(
        self, plan: JavaObject
    ) -> Iterator[tuple[str, JavaObject, frozenset[str]]]:
        """Yield each node of a parsed plan with its class name and the allowed tables and CTEs in its scope."""
        stack = [(plan, self._tables)]
        while stack:
            node, allowed_tables = stack.pop()
            node_type = node.getClass().getSimpleName()
            yield node_type, node, allowed_tables
            if node_type == "UnresolvedWith":
                for cte in _iter_java_objects(node.cteRelations().iterator()):
                    stack.append((cte._2(), allowed_tables))
                    allowed_tables |= {self._fold_case(cte._1())}
                stack.append((node.child(), allowed_tables))
            elif self._collection.isInstance(node):
                stack += [
                    (child, allowed_tables)
                    for child in _iter_java_objects(node.iterator())
                ]
            elif self._product.isInstance(node):
                stack += [
                    (child, allowed_tables)
                    for child in _iter_java_objects(node.productIterator())
                ]


def _unwrap_cte(plan: JavaObject) -> JavaObject:
    return plan.child() if plan.nodeName() == "UnresolvedWith" else plan


def _iter_java_objects(iterator: JavaObject) -> Iterator[JavaObject]:
    while iterator.hasNext():
        if isinstance(item := iterator.next(), JavaObject):
            yield item


def _get_node_name(node_type: str, node: JavaObject) -> str:
    if node_type == "UnresolvedRelation":
        return node.multipartIdentifier().mkString(".")
    if node_type == "UnresolvedGenerator":
        return node.name().unquotedString()
    return (
        node.nameParts().mkString(".")
        if node_type in ("UnresolvedFunction", "UnresolvedAttribute")
        else ""
    )


def _get_clock_function(node_type: str, node: JavaObject, name: str) -> str | None:
    if node_type == "UnresolvedFunction":
        return name if name in CLOCK_FUNCTIONS and node.arguments().isEmpty() else None
    return (
        name
        if node_type == "UnresolvedAttribute" and name in CLOCK_KEYWORD_NODES.values()
        else CLOCK_KEYWORD_NODES.get(node_type)
    )


def _sort_keys(plan: JavaObject) -> list[str] | None:
    keys = (
        list(_iter_java_objects(plan.order().iterator()))
        if plan.nodeName() == "Sort"
        else []
    )
    return (
        [key.sql() for key in keys]
        if all(key.child().nodeName() == "UnresolvedAttribute" for key in keys)
        else None
    )
