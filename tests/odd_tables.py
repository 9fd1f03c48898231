"""Small input tables covering the edge cases that the jobs must handle.

All data, including the malformed text and arrays, is synthetic.
"""

import datetime as dt
import random
from itertools import pairwise
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.sources import schemas

EDGE_CASE_TEXTS = [
    'said "no", twice',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "windows\r\nlines\r\n",
    " padded ",
    "\ttab",
    "#hash",
    "ação 😀",
    "null",
    "x" * 30_000,
]

_START_TIME = dt.datetime(2018, 2, 1)
_PRODUCT_IDS = ["hot", "a", "A", "a ", "é", "z,z", "unlisted"]
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}
_NETWORK_LAYER_SIZES = {
    "linear_forecaster": (30, 7),
    "dense_forecaster": (30, 5, 7),
    "dense_sampler": (168, 4, 7),
    "dense_critic": (47, 3, 1),
}


def write_edge_case_tables(output_dir: Path, empty: bool = False) -> str:
    """Write all input tables to ``output_dir`` as Parquet, in shuffled row order."""
    rng = random.Random(7)
    tables = (
        (schemas.ORDERS, _generate_orders),
        (schemas.ITEMS, _generate_items),
        (schemas.REVIEWS, _generate_reviews),
        (schemas.PRODUCTS, _generate_products),
        (schemas.CUSTOM_PANEL, _generate_custom_panel),
        (schemas.SYNTHETIC_SAMPLES, _generate_samples),
        (schemas.MODEL_OUTPUTS, _outputs),
        (schemas.MODEL_WEIGHTS, _generate_model_weights),
        (schemas.TRAINING_RUNS, _generate_training_runs),
        (schemas.METRIC_LOG, _generate_metric_log),
        (schemas.RUN_RESULTS, _generate_run_results),
        (schemas.STATUS_CHANGES, _generate_status_changes),
    )
    for table, generate_rows in tables:
        rows = (
            []
            if empty and table is not schemas.MODEL_WEIGHTS
            else list(generate_rows(rng))
        )
        rng.shuffle(rows)
        schema = pa.schema(
            (name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()
        )
        records = [dict(zip(table.columns, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)


def _maybe_edge_case(rng, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.12 else default


def _random_number(rng, low, high):
    return _maybe_edge_case(
        rng, round(rng.uniform(low, high), 3), None, nan, inf, -inf, 0.0
    )


def _random_array(rng, length):
    values = [
        rng.choice([0.0, rng.random(), 1.5 * rng.random()]) for _ in range(length)
    ]
    malformed_arrays = (
        [edge_value, *values[1:]] for edge_value in (None, nan, inf, -inf, -0.25)
    )
    return _maybe_edge_case(
        rng, values, None, [], values[1:], [*values, 0.0], *malformed_arrays
    )


def _make_timestamp(day, seconds=0.0):
    return _START_TIME + dt.timedelta(days=day, seconds=seconds)


def _generate_orders(rng):
    for order_no in range(400):
        status = _maybe_edge_case(
            rng, "delivered", "Delivered", "delivered ", "canceled", None
        )
        purchased_at = _make_timestamp(
            rng.randrange(330), rng.choice([0, 1800, 86_399.999999])
        )
        yield f"o{order_no}", status, _maybe_edge_case(
            rng, purchased_at, None
        ), _make_timestamp(rng.randrange(700))
    # Days 330 to 419 have no orders; the "o-edge" orders give spans of exactly 59 and 60 days.
    for day in (420, 478, 479):
        yield f"o-edge{day}", "delivered", _make_timestamp(day), _make_timestamp(
            day + 6
        )
    for day in range(70):
        yield f"o-daily{day}", "delivered", _make_timestamp(day), None


def _generate_items(rng):
    def make_item(order_id, item_no, product_id):
        return (
            order_id,
            item_no,
            product_id,
            "seller",
            _make_timestamp(1),
            _random_number(rng, 1, 90),
            None,
        )

    for order_no in range(410):
        for item_no in range(1, rng.randrange(5)):
            row = make_item(
                f"o{order_no}",
                item_no,
                _maybe_edge_case(rng, rng.choice(["hot", *_PRODUCT_IDS]), None),
            )
            yield from [row] * _maybe_edge_case(rng, 1, 2, 3)
    yield from [make_item("o-edge420", 1, "sixty days")] * 300
    yield make_item("o-edge479", 1, "sixty days")
    yield make_item("o-edge420", 2, "too short")
    yield make_item("o-edge478", 2, "too short")
    for day in range(70):
        yield make_item(f"o-daily{day}", 1, "constant")
        yield from [make_item(f"o-daily{day}", 2, "every day")] * (2 + day % 3)


def _generate_reviews(rng):
    for review_id in range(600):
        order_id = _maybe_edge_case(
            rng, rng.choice(["o1", f"o{rng.randrange(410)}"]), None, "unknown"
        )
        created_at = _maybe_edge_case(rng, _make_timestamp(rng.randrange(700)), None)
        comment = rng.choice([None, "", *EDGE_CASE_TEXTS[:-1]])
        yield review_id, order_id, _random_number(rng, 1, 5), created_at, comment


def _generate_products(rng):
    categories = ["toys", "toys", "Toys", "toys ", None, 'a "quoted",\r\nname', "brief"]
    for product_id, category in zip([*_PRODUCT_IDS[:-1], "too short"], categories):
        yield product_id, category, _maybe_edge_case(rng, 500, None)


def _generate_custom_panel(rng):
    def random_sales():
        return _maybe_edge_case(rng, rng.randrange(9), None, 40)

    series = {
        "hot": ([*range(300), *[100] * 600], random_sales),
        "a": (rng.sample(range(300), 200), random_sales),
        "A": (range(300), lambda: 4),
        "é": (rng.sample(range(300), 150), lambda: rng.randrange(-5, 5)),
        "a ": (range(0, 300, 2), lambda: -rng.randrange(1, 4)),
        "z,z": (range(230, 300), lambda: rng.randrange(3, 9)),
        "": ([0, 59], lambda: 1),
        "too short": (range(59), random_sales),
        "undated": ([None], random_sales),
        None: ([0, 0, 80, None], random_sales),
    }
    rows = [
        (product_id, day, sales_fn())
        for product_id, (days, sales_fn) in series.items()
        for day in days
    ]
    rng.shuffle(rows)
    for row_id, (product_id, day, sales) in enumerate(rows):
        date = None if day is None else _make_timestamp(day).date()
        count = _maybe_edge_case(rng, rng.randrange(4), None, -2)
        yield row_id, product_id, date, sales, _random_number(
            rng, 0, 99
        ), _random_number(rng, 1, 5), count


def _generate_samples(rng):
    invalid_dates = [
        "",
        "NaT",
        "2018-02-30",
        "2018-4-1",
        "2018-04-01 24:00:00",
        "2018-04-01\n",
    ]
    for sample_id in range(900):
        timestamp = _make_timestamp(
            rng.choice([40, rng.randrange(20, 90), rng.randrange(300)])
        )
        date_str = rng.choice([str(timestamp), str(timestamp.date())])
        date = _maybe_edge_case(
            rng, date_str, None, "0000-01-01", "2018-04-01T00:00:00", *invalid_dates
        )
        product_id = _maybe_edge_case(rng, rng.choice(_PRODUCT_IDS), None)
        target = [0.1] * 7 if product_id == "A" else _random_array(rng, 7)
        yield sample_id, product_id, date, _random_array(rng, 30), _random_array(
            rng, 8
        ), _random_array(rng, 2), target


def _outputs(rng):
    for row_id in range(1200):
        run_id = rng.choice([0, rng.randrange(14)])
        split = rng.choice(["val", "test"])
        product_id = _maybe_edge_case(rng, rng.choice(_PRODUCT_IDS), None)
        keys = product_id, _maybe_edge_case(
            rng, _make_timestamp(row_id % 9).date(), None
        )
        arrays = (
            ([0.1] * 7, [0.1] * 7)
            if run_id in (3, 4)
            else (_random_array(rng, 7), _random_array(rng, 7))
        )
        row = (
            row_id,
            run_id,
            split,
            *keys,
            *arrays,
            _random_number(rng, 0, 2),
            _random_number(rng, -2, 1),
        )
        yield from [row] * _maybe_edge_case(rng, 1, 2)
    yield from [(2000, 0, "test", "a", None, [0.5] * 7, [0.0] * 7, None, None)] * 500
    yield 2001, 50, "val", "a", None, None, [0.0] * 7, None, None


def _generate_model_weights(rng):
    for name, sizes in _NETWORK_LAYER_SIZES.items():
        for layer_no, (n_inputs, n_units) in enumerate(pairwise(sizes), 1):
            for unit_no in range(1, n_units + 1):
                weights = [rng.gauss(0, 0.3) for _ in range(n_inputs)]
                yield name, layer_no, unit_no, rng.gauss(0, 0.1), weights


def _generate_training_runs(rng):
    run_types = [("GAN", None), ("LSTM", "real_only"), ("LSTM", "augmented")]
    for run_id in (*range(12), *range(20, 80)):
        model, data_type = ("gan", None) if run_id == 9 else run_types[run_id % 3]
        sizes = [_maybe_edge_case(rng, rng.choice([32, 64]), None) for _ in range(2)]
        penalty = _maybe_edge_case(rng, rng.choice([5.0, 10.0]), None, nan, inf)
        yield run_id, run_id // 6, model, data_type, _START_TIME, 5, *sizes, penalty, rng.choice(
            [2, 5, None]
        )


def _generate_metric_log(rng):
    metric_ranges = {
        "d_loss": (-1.4, 1.1),
        "g_loss": (-3.2, 0.5),
        "val_mae": (0.005, 0.06),
    }
    positions = [
        *range(2**16 - 500, 2**16 + 500),
        *(n * 2**37 for n in range(-250, 250)),
    ]
    for line_no, position in enumerate(sorted(positions)):
        run_id = rng.choice([0, rng.randrange(70), rng.randrange(70)])
        values = [
            (
                _random_number(rng, *metric_ranges.get(metric, (-1, 2)))
                if rng.random() < 0.5
                else None
            )
            for metric in schemas.LOGGED_METRICS
        ]
        # The timestamps span the end of daylight saving time, when local times are ambiguous.
        logged_at = _make_timestamp(16, 100.25 * _maybe_edge_case(rng, line_no, 0))
        epoch = _maybe_edge_case(rng, rng.randrange(4), None)
        yield position, run_id, logged_at, epoch, _maybe_edge_case(
            rng, line_no // 2, 3
        ), *values


def _generate_run_results(rng):
    for run_id in range(150):
        data_type = _maybe_edge_case(
            rng, rng.choice(["real_only", "augmented"]), "Augmented", "a/b=c", ""
        )
        errors = [_random_number(rng, 0.05, 0.2) for _ in range(3)]
        model = _maybe_edge_case(rng, "LSTM", "", *EDGE_CASE_TEXTS[:6])
        row = (
            run_id,
            rng.randrange(30),
            model,
            data_type,
            "test",
            *errors,
            _make_timestamp(rng.randrange(3)),
        )
        yield from [row] * _maybe_edge_case(rng, 1, 2)


def _generate_status_changes(rng):
    for change_id in range(300):
        order_id = _maybe_edge_case(
            rng, rng.choice(["o2", f"o{rng.randrange(410)}"]), None, "unknown"
        )
        status = _maybe_edge_case(
            rng, rng.choice(["canceled", "delivered"]), None, "", "Delivered"
        )
        yield change_id, order_id, status, _maybe_edge_case(
            rng, _make_timestamp(rng.randrange(3)), None
        )
    yield 300, "o-edge479", "returned", _make_timestamp(500)
    yield 301, "o-daily0", "returned", _make_timestamp(500)
