"""Check timeline lookups against a brute-force comparison of every day with every period."""

import random
from datetime import date, timedelta

import pytest

from rollbook.functions.ranking import latest
from rollbook.operators import crowds, timelines
from rollbook.operators.frames import create_literal_df
from tests.staged import values

# The dates span the Unix epoch to cover both negative and positive day numbers.
DAYS = [date(1969, 12, 10) + timedelta(offset) for offset in range(50)]
KEYS = ["a", "b", "crowded", None]
_rng = random.Random(7)
PERIODS = [
    (row_id, key, _rng.choice([*DAYS[2:-2], None]), _rng.choice(DAYS[2:-2]))
    for row_id, key in enumerate(_rng.choices(KEYS, [1, 2, 30, 1], k=200))
]
TRACK = timelines.Track("start", "end", latest("start", "number"))


@pytest.fixture(scope="module")
def rows(spark):
    return create_literal_df(
        spark, PERIODS, "number int, key string, start date, end date"
    )


@pytest.fixture(scope="module")
def probes(spark):
    key_day_pairs = [(key, day) for key in KEYS for day in DAYS]
    return create_literal_df(spark, key_day_pairs, "key string, day date")


def brute_force_lookup(predicate, direction=-1):
    results = []
    for key in sorted(KEYS, key=lambda key: key or ""):
        for day in DAYS:
            candidates = [
                (direction * start.toordinal(), row_id)
                for row_id, period_key, start, end in PERIODS
                if key
                and period_key == key
                and start
                and predicate(row_id, start, end, day)
            ]
            results.append((key, day, min(candidates)[1] if candidates else None))
    return results


@pytest.mark.parametrize(
    ("arrange", "qualifies", "direction"),
    [
        (timelines.timeline, lambda row_id, start, end, day: start <= day <= end, -1),
        (timelines.started_by, lambda row_id, start, end, day: start <= day, -1),
        (timelines.next_to_start, lambda row_id, start, end, day: start > day, 1),
    ],
)
def test_as_of_join_returns_one_top_ranked_period_per_day(
    rows, probes, arrange, qualifies, direction
):
    segments = arrange(timelines.build_periods(rows, ["key"], best=TRACK), ["key"])
    joined_df = timelines.as_of_join(probes, segments, ["key"], "day")
    assert values(joined_df, "key", "day", "best.row_id") == brute_force_lookup(
        qualifies, direction
    )


@pytest.mark.parametrize(("few", "listed"), [(1000, 10), (64, 10), (0, 10), (0, 1)])
def test_index_results_are_independent_of_skew_thresholds(
    rows, probes, monkeypatch, few, listed
):
    monkeypatch.setattr(crowds, "FEW_PERIODS", few)
    monkeypatch.setattr(crowds, "MAX_LISTED_KEYS", listed)
    index = timelines.PeriodIndex.of(
        timelines.build_periods(rows, ["key"], best=TRACK), ["key"]
    )
    assert len(index.crowd.hashes) == min({1000: 0, 64: 1, 0: 3}[few], listed)
    expected = brute_force_lookup(lambda row_id, start, end, day: start <= day <= end)
    assert values(index.on(probes, "day"), "key", "day", "best.row_id") == expected
    matched_rows = values(index.on(probes, "day", "inner"), "key", "day", "best.row_id")
    assert matched_rows == [row for row in expected if row[2] is not None]


def test_timeline_tracks_are_independent(rows, probes):
    spans = timelines.build_periods(
        rows, ["key"], every=TRACK, late=TRACK._replace(where="number > 180")
    )
    joined_df = timelines.as_of_join(
        probes, timelines.timeline(spans, ["key"]), ["key"], "day"
    )
    expected = brute_force_lookup(
        lambda row_id, start, end, day: row_id > 180 and start <= day <= end
    )
    assert values(joined_df, "key", "day", "late.row_id") == expected


def test_merged_periods_match_each_covered_day_once(rows, probes):
    merged_df = timelines.merge_periods(rows, ["key"], "start", "end")
    joined_df = timelines.as_of_join(probes, merged_df, ["key"], "day", "inner")
    expected = brute_force_lookup(lambda row_id, start, end, day: start <= day <= end)
    assert values(joined_df) == [
        (key, day) for key, day, best_id in expected if best_id is not None
    ]


def test_key_with_all_possible_periods_has_at_most_one_segment_per_day(spark):
    num_days = 300
    source_df = spark.range(num_days * num_days).selectExpr(
        "id AS number",
        "'hot' AS key",
        f"DATE'2022-01-01' + int(id div {num_days}) AS start",
        f"DATE'2022-01-01' + int(id % {num_days}) AS end",
    )
    assert (
        timelines.timeline(
            timelines.build_periods(source_df, ["key"], best=TRACK), ["key"]
        ).count()
        == num_days
    )


def through_a_timeline(probes, spans, day):
    return timelines.as_of_join(
        probes, timelines.timeline(spans, ["key"]), ["key"], day
    )


def through_an_index(probes, spans, day):
    return timelines.PeriodIndex.of(spans, ["key"]).on(probes, day)


@pytest.mark.parametrize("look_up", [through_a_timeline, through_an_index])
def test_multi_page_history_returns_top_ranked_period_per_day(spark, look_up):
    rng = random.Random(11)
    base_date = date(1968, 6, 1)
    num_days = 1500
    starts = rng.choices([*range(500), *range(900, num_days)], k=400)
    spans = [(start, start + int(2 ** rng.uniform(-1, 8))) for start in starts]
    spans += [(-700_000, 40), (1200, (date.max - base_date).days)]
    source_df = create_literal_df(
        spark,
        [(row_id, *span) for row_id, span in enumerate(spans)],
        "number int, a int, b int",
    ).selectExpr("*", "'hot' AS key")
    track = timelines.Track(
        f"DATE'{base_date}' + a", f"DATE'{base_date}' + b", "number"
    )
    periods = timelines.build_periods(
        source_df, ["key"], low=track, high=track._replace(candidate="-number")
    )
    probes = spark.range(-5, num_days + 300).selectExpr(
        "int(id) AS offset", "'hot' AS key"
    )
    joined_df = look_up(probes, periods, f"DATE'{base_date}' + offset")
    active_ids_by_offset = {
        offset: [
            row_id
            for row_id, (start, end) in enumerate(spans)
            if start <= offset <= end
        ]
        for offset in range(-5, num_days + 300)
    }
    assert values(joined_df, "offset", "low", "-high") == [
        (offset, min(row_ids, default=None), max(row_ids, default=None))
        for offset, row_ids in active_ids_by_offset.items()
    ]


def test_hot_key_with_long_history_joins_on_date_bucket(spark, capsys):
    rng, num_days = random.Random(16), 16 * 365
    spans = [
        ("hot", start, start + rng.randrange(5))
        for start in range(num_days)
        if start % 50 > 5
    ]
    spans += [("hot", -9000, -8000), ("hot", num_days, 2_000_000), ("calm", 100, 4000)]
    source_df = spark.createDataFrame(spans, "key string, a int, b int")
    track = timelines.Track("DATE'2008-07-01' + a", "DATE'2008-07-01' + b", "-a")
    periods = timelines.build_periods(source_df, ["key"], best=track)
    day = "DATE'2008-07-01' + offset"
    offsets = [-9001, -8500, *range(-3, num_days + 3, 7), 30_000, 2_000_001]
    probe_rows = [(key, offset) for key in ("calm", "hot") for offset in offsets]
    probes = create_literal_df(spark, probe_rows, "key string, offset int")
    expected = [
        (
            key,
            offset,
            max(
                (
                    start
                    for span_key, start, end in spans
                    if span_key == key and start <= offset <= end
                ),
                default=None,
            ),
        )
        for key, offset in probe_rows
    ]
    for look_up in (through_a_timeline, through_an_index):
        joined_df = look_up(probes, periods, day)
        assert values(joined_df, "key", "offset", "-best") == expected
        joined_df.explain()
        (join_line,) = [
            line for line in capsys.readouterr().out.splitlines() if "Join" in line
        ]
        assert "_bucket" in join_line.partition("LeftOuter")[0]

    sizes = values(
        timelines.PeriodIndex.of(periods, ["key"]).lists, "key", "size(_spans)"
    )
    assert (
        sizes[0] == ("calm", 1)
        and sizes[1][0] == "hot"
        and sizes[-1][1] == crowds.BUCKET_DAYS
    )


def test_always_top_ranked_period_yields_single_segment(spark):
    period_rows = [(1, "a", DAYS[0], DAYS[40]), (2, "a", DAYS[0], DAYS[9])]
    source_df = create_literal_df(
        spark, period_rows, "number int, key string, start date, end date"
    )
    segments = timelines.timeline(
        timelines.build_periods(source_df, ["key"], best=TRACK), ["key"]
    )
    assert values(segments, "first_day", "last_day", "best.row_id") == [
        (DAYS[0], DAYS[40], 1)
    ]


def test_hot_key_page_size_stays_bounded_as_history_grows(spark):
    def get_max_page_size(years):
        date_a, date_b = (
            f"DATE'2000-01-01' + int(pmod(xxhash64(id, {seed}), {365 * years}))"
            for seed in (1, 2)
        )
        track = timelines.Track(
            f"least({date_a}, {date_b})", f"greatest({date_a}, {date_b})", "id"
        )
        source_df = spark.range(2_000 * years).selectExpr("id", "'hot' AS key")
        split_periods = timelines._split_periods(
            timelines.build_periods(source_df, ["key"], best=track)
        )
        pages = timelines._paginate_periods(
            timelines._trim_overlaps(split_periods, ["key"]), ["key"]
        )
        return max(values(pages.groupBy("_page").count(), "count"))

    assert get_max_page_size(16) < 2 * get_max_page_size(1) < 1_000
