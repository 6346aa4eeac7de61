"""Test the generic operators against brute-force results on small datasets with nulls, duplicates and hot keys."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from cellmart.operators import checks, dedup, layout, merge, profile, ranking, versions
from cellmart.operators.components import connected_components
from cellmart.operators.joins import join_null_safe, salted_join, union_all
from tests.support.compare import get_physical_plan, collect_rows, collect_sorted_values


def nulls_first(row):
    return [(value is not None, value) for value in row]


@pytest.fixture(scope="module")
def contested():
    rng = random.Random(3)
    keys = [None, *[0] * 15, *range(30)]
    texts = [None, "a", "B", "Ａ", "\U0001f4f6"]
    return [
        (rng.choice(keys), rng.choice(texts), rng.choice([None, -1.0, 2.5]))
        for _ in range(150)
    ]


class TestOneRowPerKey:
    SCHEMA = "key int, text string, number double"

    @pytest.mark.parametrize(
        ("operator", "choose"),
        [(dedup.least_per_key, min), (dedup.greatest_per_key, max)],
    )
    def test_compares_full_rows_nulls_first_and_by_code_point(
        self, spark, contested, operator, choose
    ):
        keys = {row[0] for row in contested}
        expected = [
            choose((row for row in contested if row[0] == key), key=nulls_first)
            for key in keys
        ]
        deduped_df = operator(spark.createDataFrame(contested, self.SCHEMA), ["key"])
        assert Counter(map(tuple, deduped_df.collect())) == Counter(expected)

    def test_deduplicated_rows_plus_dropped_duplicates_equal_input(
        self, spark, contested
    ):
        df = spark.createDataFrame(contested, self.SCHEMA)
        union_df = dedup.least_per_key(df, ["key"]).unionByName(
            dedup.find_dropped_duplicates(df, ["key"])
        )
        assert Counter(map(tuple, union_df.collect())) == Counter(contested)

    @pytest.mark.parametrize("hot_above", [3, 1_000])
    def test_duplicate_candidates_are_independent_of_hot_key_threshold(
        self, spark, contested, hot_above, monkeypatch
    ):
        monkeypatch.setattr(dedup, "_HOTTEST_KEYS", 2)
        key_counts = Counter(row[0] for row in contested)
        candidates_df = dedup.find_duplicate_candidates(
            spark.createDataFrame(contested, self.SCHEMA), ["key"], hot_above
        )
        assert Counter(map(tuple, candidates_df.collect())) == Counter(
            row for row in contested if key_counts[row[0]] > 1
        )

    def test_partial_aggregation_precedes_single_shuffle(self, spark, contested):
        plan = get_physical_plan(
            dedup.least_per_key(spark.createDataFrame(contested, self.SCHEMA), ["key"])
        )
        assert plan.count(") Exchange") == 1
        assert plan.index("partial_min") < plan.index(") Exchange")

    def test_repeat_rows_spreads_large_counts_across_partitions(self, spark):
        df = spark.createDataFrame(
            [("hot", 1_005), ("single", 1), ("none", 0)], "name string, copies long"
        )
        repeated_df = dedup.repeat_rows(df, "copies", per_chunk=10).withColumn(
            "task", F.spark_partition_id()
        )
        rows = collect_sorted_values(repeated_df, "name", "task")
        assert Counter(name for name, _ in rows) == {"hot": 1_005, "single": 1}
        assert len({partition_id for name, partition_id in rows if name == "hot"}) == 4


class TestMerges:
    def test_key_matching_is_null_safe(self, spark):
        target_df = spark.createDataFrame(
            [(None, "old"), (1, "old"), (2, "old")], "key int, value string"
        )
        source_df = spark.createDataFrame(
            [(None, "new"), (2, None), (3, "new")], "key int, value string"
        )
        merged_df = merge.replace_by_key(target_df, source_df, ["key"])
        assert collect_sorted_values(merged_df, "key", "value") == [
            (None, "new"),
            (1, "old"),
            (2, None),
            (3, "new"),
        ]
        assert collect_sorted_values(
            merge.anti_join(source_df, target_df, ["key"]), "key"
        ) == [3]
        assert collect_sorted_values(
            join_null_safe(target_df, source_df.select("key"), ["key"]), "key"
        ) == [None, 2]

    def test_upsert_sets_only_supplied_columns_and_skips_stale_changes(self, spark):
        target_df = spark.createDataFrame(
            [
                ("a", 1.0, None, 5),
                ("b", 2.0, "kept", 5),
                ("c", 3.0, "kept", None),
                ("d", 4.0, "kept", 5),
            ],
            "id string, price double, note string, position int",
        )
        changes_df = spark.createDataFrame(
            [("a", None, 6), ("b", 9.0, 5), ("c", 9.0, 1), ("e", 9.0, 1)],
            "id string, price double, position int",
        )
        merged_df = merge.upsert(
            target_df, changes_df, ["id"], "position", {"note": F.lit("inserted")}
        )
        rows_with_original_note = [
            ("b", 2.0, "kept"),
            ("c", 9.0, "kept"),
            ("d", 4.0, "kept"),
        ]
        assert collect_sorted_values(merged_df, "id", "price", "note") == [
            ("a", None, None),
            *rows_with_original_note,
            ("e", 9.0, "inserted"),
        ]

    def test_union_fills_missing_columns_with_null(self, spark):
        union_df = union_all(
            [spark.sql("SELECT 0 AS id"), spark.sql("SELECT 7 AS score, 1 AS id")]
        )
        assert collect_sorted_values(union_df, "id", "score") == [(0, None), (1, 7)]


class TestVersions:
    def test_scd2_version_starts_only_when_tracked_column_changes(self, spark):
        service_by_month = {1: "DSL", 2: "DSL", 4: "DSL", 5: None, 6: None, 7: "DSL"}
        rows = [
            ("a", date(2025, month, 1), service)
            for month, service in service_by_month.items()
        ]
        rows.append(("b", date(2025, 3, 1), None))
        snapshots_df = spark.createDataFrame(
            rows, "id string, taken date, service string"
        )
        scd2_df = versions.build_scd2_versions(snapshots_df, "id", "taken", ["service"])
        assert collect_sorted_values(
            scd2_df, "id", versions.START, versions.END, "service", versions.IS_CURRENT
        ) == [
            ("a", date(2025, 1, 1), date(2025, 5, 1), "DSL", False),
            ("a", date(2025, 5, 1), date(2025, 7, 1), None, False),
            ("a", date(2025, 7, 1), None, "DSL", True),
            ("b", date(2025, 3, 1), None, None, True),
        ]
        joined_df = versions.join_scd2_as_of(
            snapshots_df.drop("service"), scd2_df, "id", "taken"
        )
        assert [
            start.month
            for *_, start in collect_sorted_values(
                joined_df, "id", "taken", versions.START
            )
        ] == [1, 1, 1, 5, 5, 7, 3]


class TestRanking:
    @pytest.fixture
    def many_slices(self, spark):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "9")
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        return session

    def test_row_numbers_are_contiguous_across_partitions(self, many_slices):
        df = many_slices.range(500).withColumn("score", F.col("id") % 3)
        ranked_df = ranking.with_row_number(df, [F.desc("score"), "id"], "rank")
        expected_ids = sorted(range(500), key=lambda row_id: (-(row_id % 3), row_id))
        assert collect_sorted_values(ranked_df, "rank", "id") == list(
            enumerate(expected_ids, 1)
        )

    def test_running_totals_span_partitions_and_include_ties(self, many_slices):
        df = many_slices.range(300).withColumn("step", F.floor(F.col("id") / 4))
        totals_df = ranking.with_running_total(df, ["step"], "id", "so_far")
        assert collect_sorted_values(totals_df, "id", "so_far") == [
            (n, sum(range(n // 4 * 4 + 4))) for n in range(300)
        ]

    def test_running_totals_reset_per_group_across_partitions(self, many_slices):
        df = many_slices.range(300).withColumn(
            "kind", F.when(F.col("id") >= 200, F.floor(F.col("id") / 10))
        )
        totals_df = ranking.with_running_total(
            df, ["id"], "id", "so_far", within=["kind"]
        )
        expected = [
            (n, sum(range(0 if n < 200 else n // 10 * 10, n + 1))) for n in range(300)
        ]
        assert collect_sorted_values(totals_df, "id", "so_far") == expected

    def test_salted_join_spreads_hot_key_and_matches_unsalted_join(self, many_slices):
        many_slices.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        skewed_df = many_slices.range(900).withColumn(
            "kind", F.when(F.col("id") >= 800, F.col("id"))
        )
        lookup_df = many_slices.createDataFrame(
            [(None, "hot"), (800, "rare"), (7, "unused")], "kind long, name string"
        )
        joined_df = salted_join(skewed_df, lookup_df, "kind", "id").withColumn(
            "task", F.spark_partition_id()
        )
        assert collect_sorted_values(joined_df, "id", "name") == collect_sorted_values(
            join_null_safe(skewed_df, lookup_df, ["kind"], "left"), "id", "name"
        )
        assert max(Counter(collect_sorted_values(joined_df, "task")).values()) < 450


def compute_expected_components(edges):
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return sorted((node, root) for node, root in roots.items() if node != root)


_rng = random.Random(4)
GRAPHS = {
    "empty": [],
    "loops_and_copies": [(1, 1), (2, 3), (3, 2), (2, 3), (5, 5), (5, 4)],
    "long_shuffled_chain": list(itertools.pairwise(_rng.sample(range(400), 400))),
    "hub_with_the_highest_id": [(999, node) for node in range(-50, 50)],
    "sparse": [(_rng.randrange(300), _rng.randrange(300)) for _ in range(170)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_connected_components_match_brute_force(spark, name):
    components_df = connected_components(
        spark.createDataFrame(GRAPHS[name], "a long, b long")
    )
    assert collect_sorted_values(
        components_df, "node", "component"
    ) == compute_expected_components(GRAPHS[name])


class TestChecks:
    @staticmethod
    def outcomes(df, *suite):
        results = collect_rows(checks.run_checks(df, "table", suite))
        return {
            row["check_name"]: (row["failed"], row["total"], row["status"])
            for row in results
        }

    def test_each_check_type_counts_its_failures(self, spark):
        df = spark.createDataFrame(
            [
                (-75.0, "5G"),
                (-150.0, "4G"),
                (-140.0, "WiFi"),
                (35.0, None),
                (None, None),
            ],
            "signal double, type string",
        )
        suite = [
            checks.not_null("signal"),
            checks.in_range("signal", -140, -40),
            checks.positive("signal"),
            checks.accepted_values("type", ["5G", "4G", "LTE"]),
            checks.no_duplicates("type"),
            checks.no_duplicates("signal", "type"),
        ]
        assert self.outcomes(df, *suite) == {
            "not_null(signal)": (1, 5, "FAIL"),
            "range(signal,[-140,-40])": (2, 4, "FAIL"),
            "positive(signal)": (3, 4, "FAIL"),
            "accepted_values(type)": (1, 3, "FAIL"),
            "no_duplicates(type)": (1, 5, "FAIL"),
            "no_duplicates(signal,type)": (0, 5, "PASS"),
        }

    @pytest.mark.parametrize(
        ("bad", "pass_rate", "status"),
        [
            (0, 100.0, "PASS"),
            (1, 100.0, "WARN"),
            (1_000, 99.0, "WARN"),
            (1_001, 99.0, "FAIL"),
        ],
    )
    def test_status_uses_unrounded_pass_rate(self, spark, bad, pass_rate, status):
        result_df = checks.run_checks(
            spark.range(1 - bad, 100_001 - bad), "table", [checks.positive("id")]
        )
        assert collect_sorted_values(result_df, "pass_rate", "status", "details") == [
            (pass_rate, status, f"{bad} values not above 0")
        ]

    def test_empty_table_passes_only_duplicate_check(self, spark):
        results = self.outcomes(
            spark.range(0), checks.not_null("id"), checks.no_duplicates("id")
        )
        assert results == {
            "not_null(id)": (0, 0, "FAIL"),
            "no_duplicates(id)": (0, 0, "PASS"),
        }

    def test_count_orphans_separates_null_keys_and_deduplicates_parents(self, spark):
        keys = [("a", 1), ("a", 1), ("a", None), ("b", 2), ("b", 2), (None, 3)]
        child_df = spark.createDataFrame(keys, "x string, y int")
        parent_df = spark.createDataFrame(
            [("a", 1), ("a", 1), ("b", 3), (None, 3)], "x string, y int"
        )
        report_df = checks.count_orphans(
            child_df,
            {"both": parent_df, "x": parent_df.select("x"), "y": parent_df.select("y")},
        )
        assert collect_sorted_values(report_df, *report_df.columns) == [
            ("both", 6, 2, 2, 1),
            ("x", 6, 1, 0, 0),
            ("y", 6, 1, 2, 1),
        ]


def test_only_null_and_nan_count_as_missing(spark):
    df = spark.createDataFrame(
        [(math.nan, "NaN"), (math.inf, ""), (None, None), (1.0, " ")],
        "x double, y string",
    )
    missing_df = profile.count_missing_values(df)
    assert collect_sorted_values(missing_df, *missing_df.columns) == [
        ("x", 4, 1, 1, 50.0),
        ("y", 4, 1, 0, 25.0),
    ]


def test_z_values_interleave_range_bucket_bits(spark):
    points = [
        (x, f"{y:03d}") for x in (0, 1, 2, 77, 128, 255) for y in (0, 1, 100, 255)
    ]
    boundaries = {"x": list(range(1, 256)), "y": [f"{y:03d}" for y in range(1, 256)]}
    z_values_df = layout.with_z_value(
        spark.createDataFrame([(None, None), *points], "x int, y string"), boundaries
    )

    def interleave_bits(x, y):
        return int(
            "".join(a + b for a, b in zip(f"{x:08b}", f"{int(y):08b}", strict=True)), 2
        )

    assert collect_sorted_values(z_values_df, "x", "y", layout.Z_VALUE) == [
        (None, None, 0),
        *((*p, interleave_bits(*p)) for p in points),
    ]
