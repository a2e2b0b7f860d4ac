"""Declarative data quality tests for the warehouse models."""

import logging
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from gridrisk.functions.labels import matching_labels
from gridrisk.operators.joins import lookup_join
from gridrisk.schemas import CONNECTION_KEY, ZONE_KEY, schema_of
from gridrisk.session import create_literal_df, run_concurrently
from gridrisk.sources.files import FileStore
from gridrisk.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_ROW_KEY_SCHEMA = schema_of([*CONNECTION_KEY, *ZONE_KEY])


class Rule(NamedTuple):
    """A column-level test: 'not_null', 'unique' or 'accepted_values' (with ``values``)."""

    model: str
    column: str
    test: str
    values: tuple[str, ...] = ()


class ValidationResult(NamedTuple):
    """The overall pass/fail status and one result row per rule."""

    passed: bool
    results: DataFrame


class RuleFailures(NamedTuple):
    """The stored rows that violate a rule, with their count and output directory."""

    rule: Rule
    count: int
    folder: str
    rows: DataFrame


def not_null(model: str, *columns: str) -> list[Rule]:
    """Create a 'not_null' rule for each of the given columns of a model."""
    return [Rule(model, column, "not_null") for column in columns]


RULES = (
    *not_null(
        "stg_ev", "station_id", "latitude", "longitude", "lat_round", "lon_round"
    ),
    *not_null("stg_weather", "lat_round", "lon_round", "temperature_f", "condition"),
    *not_null("dim_station", "station_id", "latitude", "longitude"),
    Rule("dim_station", "station_id", "unique"),
    *not_null("dim_weather", "weather_zone_id", "temperature_f", "condition"),
    Rule("dim_weather", "weather_zone_id", "unique"),
    *not_null(
        "fct_risk", "station_id", "risk_score", "risk_band", "est_revenue_at_risk"
    ),
    Rule("fct_risk", "risk_band", "accepted_values", ("High", "Medium", "Low")),
    *not_null("fact_station_status", "station_id", "risk_score", "scored_at"),
)


def select_rules(models: Collection[str], rules: Iterable[Rule] = RULES) -> list[Rule]:
    """Return the rules that apply to the given models."""
    return [rule for rule in rules if rule.model in models]


def count_failures(
    models: Mapping[str, DataFrame], rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return model, column_name, test, failures and passed for each rule.

    'not_null' rules count failing rows; the others count distinct failing values. All rules on a
    DataFrame share one scan, even if it backs several models, except that each 'unique' rule
    groups by its own column.
    """
    results, rules_by_df = [], defaultdict(list)
    for rule in rules:
        if rule.test == "unique":
            value_counts_df = (
                models[rule.model]
                .filter(isnotnull(rule.column))
                .groupBy(rule.column)
                .count()
            )
            results.append(_evaluate_rules(value_counts_df, [rule]))
        else:
            rules_by_df[models[rule.model]].append(rule)
    results += [_evaluate_rules(df, df_rules) for df, df_rules in rules_by_df.items()]
    return reduce(DataFrame.union, results).withColumn("passed", expr("failures = 0"))


def check_models(
    models: Mapping[str, DataFrame], rules: Sequence[Rule] = RULES
) -> ValidationResult:
    """Evaluate every rule without stopping on failures, and log each result."""
    failure_counts_df = count_failures(models, rules)
    results = sorted(failure_counts_df.collect())
    for model, column, test, failures, passed in results:
        level = logging.INFO if passed else logging.WARNING
        log.log(level, "Test %s on %s.%s: %d failures.", test, model, column, failures)
    all_passed = all(result.passed for result in results)
    log.info("The data tests %s.", "passed" if all_passed else "failed")
    return ValidationResult(
        all_passed,
        create_literal_df(
            failure_counts_df.sparkSession, results, failure_counts_df.schema
        ),
    )


def check_warehouse(
    warehouse: Warehouse, rules: Sequence[Rule] = RULES
) -> ValidationResult:
    """Validate the models stored in the warehouse."""
    model_names = {rule.model for rule in rules}
    return check_models({name: warehouse.table(name) for name in model_names}, rules)


def find_rows_with_nulls(
    model: str, df: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return the rows that fail a 'not_null' rule, with ``model`` and ``null_columns`` added."""
    required_columns = [
        rule.column for rule in select_rules([model], rules) if rule.test == "not_null"
    ]
    null_columns = matching_labels({name: isnull(name) for name in required_columns})
    failing_df = df.filter(
        " OR ".join(f"{name} IS NULL" for name in required_columns) or "false"
    )
    return failing_df.withColumns({"model": lit(model), "null_columns": null_columns})


def store_failures(
    models: Mapping[str, DataFrame], root: str, rules: Sequence[Rule] = RULES
) -> list[RuleFailures]:
    """Write each rule's full failing rows to its own directory, overwriting previous results.

    A passing rule has no directory. All rules for a model share a single write pass.
    """
    spark = next(iter(models.values())).sparkSession
    file_store = FileStore(spark)

    def store_model_failures(model: str) -> list[RuleFailures]:
        df = models[model]
        model_rules = select_rules([model], rules)
        staging_dir = f"{root}/_drafts/{uuid.uuid4().hex}"
        _explode_violations(df, model_rules).write.partitionBy("rule").parquet(
            staging_dir
        )
        reader, results = spark.read.schema(df.schema), []
        staged_df = spark.read.schema("rule int").parquet(staging_dir)
        counts = dict(staged_df.groupBy("rule").count().collect())
        for rule_index, rule in enumerate(model_rules):
            output_dir = f"{root}/{model}/{rule.column}.{rule.test}"
            count = counts.get(rule_index, 0)
            file_store.publish(f"{staging_dir}/rule={rule_index}", output_dir)
            log.info(
                "%d rows break %s on %s.%s: %s",
                count,
                rule.test,
                model,
                rule.column,
                output_dir,
            )
            stored_df = (
                reader.parquet(output_dir)
                if count
                else create_literal_df(spark, [], df.schema)
            )
            results.append(RuleFailures(rule, count, output_dir, stored_df))
        return results

    jobs = [
        partial(store_model_failures, model)
        for model in dict.fromkeys(rule.model for rule in rules)
    ]
    return [result for results in run_concurrently(spark, jobs) for result in results]


def union_failing_rows(rule_failures: Sequence[RuleFailures]) -> DataFrame:
    """Union the stored failures of all rules, keeping each row's failing value and key columns."""

    def to_common_schema(failures: RuleFailures) -> DataFrame:
        model, column, test, _ = failures.rule
        key_exprs = (
            (
                col(key.name)
                if key.name in failures.rows.columns
                else lit(None).cast(key.dataType)
            )
            for key in _ROW_KEY_SCHEMA
        )
        failure_exprs = (*map(lit, (model, column, test)), col(column).cast("string"))
        output_columns = (
            "model",
            "column_name",
            "test",
            "failing_value",
            *_ROW_KEY_SCHEMA.names,
        )
        return failures.rows.select(*failure_exprs, *key_exprs).toDF(*output_columns)

    return reduce(DataFrame.union, map(to_common_schema, rule_failures))


def _explode_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Emit each row once per rule it violates, with that rule's index as ``rule``."""
    flagged_df, violation_exprs = df, []
    for rule_index, (_, column, test, accepted_values) in enumerate(rules):
        match test:
            case "not_null":
                is_violation = isnull(column)
            case "accepted_values":
                is_violation = ~col(column).isin(*accepted_values)
            case "unique":
                duplicate_flags_df = df.groupBy(column).agg(
                    (F.count("*") > 1).alias(f"_repeated_{rule_index}")
                )
                is_violation = col(f"_repeated_{rule_index}")
                flagged_df = lookup_join(
                    flagged_df,
                    duplicate_flags_df.filter(is_violation),
                    [column],
                    df.columns[:2],
                )
            case _:
                raise ValueError(f"No such test: {test}")
        violation_exprs.append(when(is_violation, rule_index))
    return flagged_df.select(
        *df.columns, explode(array_compact(array(*violation_exprs))).alias("rule")
    )


def _failure_count_expr(rule: Rule) -> Column:
    value = col(rule.column)
    match rule.test:
        case "not_null":
            return count_if(value.isNull())
        case "unique":
            return count_if(col("count") > 1)
        case "accepted_values":
            return count_distinct(when(~value.isin(*rule.values), value))
    raise ValueError(f"No such test: {rule.test}")


def _evaluate_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    result_exprs = (
        struct(
            lit(rule.model), lit(rule.column), lit(rule.test), _failure_count_expr(rule)
        )
        for rule in rules
    )
    return (
        df.agg(array(*result_exprs).alias("outcomes"))
        .selectExpr("inline_outer(outcomes)")
        .toDF("model", "column_name", "test", "failures")
    )
