"""Detection rules: five built-in rules plus site-specific rules loaded from a table.

Rules are declarative: a required tag and a predicate on one event feature. A rule does not fire if
it cannot be evaluated because it is invalid, raises an error or needs a value the event lacks.
"""

import json
import logging
import math
import operator
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    inline,
    inline_outer,
    lit,
    nanvl,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from watchfloor.functions.columns import array_of_matches, try_predicate
from watchfloor.functions.messages import (
    BRUTE_FORCE,
    LOGIN_SUCCESS,
    PRIVILEGE_ESC,
    has_tag,
)
from watchfloor.functions.scores import CRITICAL, HIGH, LOW, MEDIUM, SEVERITY_WEIGHTS
from watchfloor.schemas import FEATURES, TABLE_SCHEMAS

logger = logging.getLogger(__name__)

COMPARISONS = {">=": operator.ge, "<=": operator.le, "=": operator.eq}
REPORTED_FIELDS = ("rule_id", "rule_name", "severity", "mitre")
# All site rules are sent to every task, so larger tables are rejected.
MAX_SITE_RULES = 100_000


@dataclass(frozen=True)
class Rule:
    """A detection rule: alert metadata and the predicates that must all match an event.

    ``condition`` accepts any SQL predicate over the event's columns, for rules defined in code that
    need more than a tag and a comparison.
    """

    rule_id: str
    rule_name: str
    severity: str | None
    mitre: str | None
    required_tag: str | None = None
    feature: str | None = None
    comparison: str | None = None
    threshold: float | None = None
    condition: str | None = None

    def fires(self, events: DataFrame) -> Column:
        """Return a non-null boolean column indicating whether the rule fires on each event."""
        predicates = []
        if self.required_tag is not None:
            predicates.append(
                has_tag(self.required_tag) if "tags" in events.columns else lit(False)
            )
        if self.feature is not None:
            predicates.append(self._number_test(events))
        if self.condition is not None:
            predicates.append(self._condition_test(events))
        return reduce(operator.and_, predicates) if predicates else lit(True)

    def report(self) -> Column:
        """Return the struct added to ``sigma_alerts`` when the rule fires."""
        fields = ", ".join(f"{name}: string" for name in REPORTED_FIELDS)
        values = [lit(getattr(self, name)) for name in REPORTED_FIELDS]
        return struct(*values).cast(f"struct<{fields}>")

    def _number_test(self, events: DataFrame) -> Column:
        has_feature = self.feature in FEATURES and self.feature in events.columns
        has_threshold = self.threshold is not None and not math.isnan(self.threshold)
        if not (has_feature and has_threshold and self.comparison in COMPARISONS):
            return lit(False)
        return COMPARISONS[self.comparison](
            col(self.feature), self.threshold
        ).eqNullSafe(True)

    def _condition_test(self, events: DataFrame) -> Column:
        try:
            events.filter(self.condition)
        except AnalysisException as error:
            logger.warning(
                "Rule %s cannot be evaluated and never fires: %s", self.rule_id, error
            )
            return lit(False)
        return try_predicate(events.sparkSession, self.condition)


# The built-in rules, each with its MITRE ATT&CK technique.
BRUTE_FORCE_RULE = Rule(
    "SIGMA-001", "Brute Force SSH", HIGH, "T1110", BRUTE_FORCE, "attempts_5min", ">=", 5
)
PRIVILEGE_ESCALATION_RULE = Rule(
    "SIGMA-002", "Privilege Escalation", CRITICAL, "T1548", PRIVILEGE_ESC
)
NIGHT_LOGIN_RULE = Rule(
    "SIGMA-003", "Off-Hours Login", MEDIUM, "T1078", LOGIN_SUCCESS, "is_night", "=", 1
)
PASSWORD_SPRAY_RULE = Rule(
    "SIGMA-004",
    "Multiple Users Same IP",
    HIGH,
    "T1110.003",
    None,
    "distinct_users_5min",
    ">=",
    3,
)
CRITICAL_SEVERITY_RULE = Rule(
    "SIGMA-005", "Critical Severity Event", CRITICAL, "T1499", None, "severity", "<=", 2
)
BUILT_IN_RULES = (
    BRUTE_FORCE_RULE,
    PRIVILEGE_ESCALATION_RULE,
    NIGHT_LOGIN_RULE,
    PASSWORD_SPRAY_RULE,
    CRITICAL_SEVERITY_RULE,
)

# Placeholder for an empty rule list, so the empty result still has the correct type.
_NEVER_MATCH_RULE = Rule("", "", None, None, feature="none")


def collect_site_rules(site_rules: DataFrame) -> list[Rule]:
    """Eagerly collect a ``site_rules`` table to the driver as ``Rule`` objects."""
    rows = site_rules.select(*TABLE_SCHEMAS["site_rules"].names).take(
        MAX_SITE_RULES + 1
    )
    if len(rows) > MAX_SITE_RULES:
        raise ValueError(f"There are more than {MAX_SITE_RULES} site rules.")
    return [Rule(**row.asDict()) for row in rows]


def with_fired_rules(
    events: DataFrame,
    rules: Sequence[Rule] = BUILT_IN_RULES,
    site_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Add ``sigma_alerts``: the rules that fire on each event, sorted by ID. Does not shuffle.

    ``rules`` are compiled to column expressions. ``site_rules``, from ``collect_site_rules``, are
    embedded as one literal and filtered per event, so the plan is the same for any number of them.
    """
    sorted_rules = sorted(rules, key=lambda rule: rule.rule_id) or [_NEVER_MATCH_RULE]
    fired_rules = array_of_matches(
        (rule.fires(events), rule.report()) for rule in sorted_rules
    )
    if site_rules:
        fired_rules = sort_array(
            concat(fired_rules, _evaluate_site_rules(events, site_rules))
        )
    return events.withColumn("sigma_alerts", fired_rules)


def rule_score() -> Column:
    """Return the highest severity weight in an event's ``sigma_alerts``, or 0 if no rule fired."""
    severities = col("sigma_alerts.severity")
    sorted_weights = sorted(
        SEVERITY_WEIGHTS.items(), key=lambda item: item[1], reverse=True
    )
    return coalesce(
        *[
            when(array_contains(severities, name), weight)
            for name, weight in sorted_weights
        ],
        when(array_size("sigma_alerts") > 0, SEVERITY_WEIGHTS[LOW]).otherwise(0.0),
    )


def explode_rule_hits(events: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per event and fired rule, with ``passthrough_columns`` and rule metadata."""
    # With a plain ``inline``, Spark would infer a filter that evaluates all rules two more times.
    return events.select(*passthrough_columns, inline_outer("sigma_alerts")).filter(
        "rule_id IS NOT NULL"
    )


def count_hits_by_rule(
    events: DataFrame, rules: Sequence[Rule] = BUILT_IN_RULES
) -> DataFrame:
    """Return ``hits``, ``sole_hits`` (no other rule fired) and ``ip_count`` for each rule."""
    flag_columns = [f"rule_{index}" for index in range(len(rules))]
    flags = events.select(
        "ip",
        *[rule.fires(events).alias(name) for rule, name in zip(rules, flag_columns)],
    )
    hit_count_sql = " + ".join(f"int({name})" for name in flag_columns)
    per_ip = (
        flags.filter(f"{hit_count_sql} > 0")
        .groupBy("ip")
        .agg(
            *[expr(f"count_if({name}) AS {name}") for name in flag_columns],
            *[
                expr(f"count_if({name} AND {hit_count_sql} = 1) AS {name}_alone")
                for name in flag_columns
            ],
        )
    )
    per_rule = [
        struct(
            rule.report().alias("rule"),
            expr(f"coalesce(sum({name}), 0) AS hits"),
            expr(f"coalesce(sum({name}_alone), 0) AS sole_hits"),
            expr(f"count_if({name} > 0 AND ip IS NOT NULL) AS ip_count"),
        )
        for rule, name in zip(rules, flag_columns)
    ]
    return (
        per_ip.agg(array(*per_rule).alias("rules"))
        .select(inline("rules"))
        .select("rule.*", "hits", "sole_hits", "ip_count")
    )


def _evaluate_site_rules(events: DataFrame, site_rules: Sequence[Rule]) -> Column:
    tags = col("tags") if "tags" in events.columns else lit(None).cast("array<string>")

    def fires(rule: Column) -> Column:
        feature_value = coalesce(
            *[
                when(rule["feature"] == name, col(name))
                for name in FEATURES
                if name in events.columns
            ],
            lit(None).cast("double"),
        )
        threshold = nanvl(rule["threshold"], lit(None))
        threshold_checks = [
            when(rule["comparison"] == symbol, compare(feature_value, threshold))
            for symbol, compare in COMPARISONS.items()
        ]
        tag_matches = rule["required_tag"].isNull() | array_contains(
            tags, rule["required_tag"]
        )
        return tag_matches & (rule["feature"].isNull() | coalesce(*threshold_checks))

    rules_json = lit(json.dumps(list(map(asdict, site_rules))))
    fired_rules = F.filter(
        from_json(rules_json, ArrayType(TABLE_SCHEMAS["site_rules"])), fires
    )
    return transform(
        fired_rules,
        lambda rule: struct(*[rule[name].alias(name) for name in REPORTED_FIELDS]),
    )
