"""The change join for any two change tables, configured by arguments or descriptions.

``change_join`` is the warehouse detail job with everything the levy/payer
pair fixes made a parameter: each side's decoded live records, its history
table, its version key and the join columns, and the output columns.
``run_job_descriptions`` builds one such join per node of a job description
(tables with their column types, the key mapping of each table to its
partner's history, and the job graph), reading inputs through a callback.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from graphlib import TopologicalSorter
from importlib import resources
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard import schemas as S
from changeyard.functions import decode
from changeyard.operators import lookup
from changeyard.operators.versions import latest_versions
from changeyard.plans.warehouse import payer_total_bootstrap_job
from changeyard.sources.tables import read_table


@dataclass
class ChangeSide:
    """One input of a change join.

    ``live``: decoded live change records. ``history``: stored versions of
    the same columns, or None. ``version_key``: what a version belongs to;
    it must contain the join columns. ``select``: output columns taken from
    this side, as ``{output name: column}``.
    """

    live: DataFrame
    history: DataFrame | None
    version_key: Sequence[str]
    select: Mapping[str, str]
    seq: str = "seq"
    op: str = "op"


def renamed_side(side: ChangeSide, names: Mapping[str, str]) -> ChangeSide:
    """``side`` with columns renamed by ``names``; the output columns taken from it stay the same."""
    return replace(side, live=side.live.withColumnsRenamed(names),
                   history=None if side.history is None else side.history.withColumnsRenamed(names),
                   version_key=[names.get(c, c) for c in side.version_key],
                   select={n: names.get(c, c) for n, c in side.select.items()},
                   seq=names.get(side.seq, side.seq), op=names.get(side.op, side.op))


def change_join(left: ChangeSide, right: ChangeSide, on: Sequence[str | tuple[str, str]],
                policy: str = "touched") -> DataFrame:
    """Latest live versions of two change tables joined on ``on``, after history backfill.

    ``on`` lists join columns, as (left, right) where their names differ.
    ``touched``: each side's history is fetched for every key in either
    live input. ``unmatched``: a side's history is fetched only for keys
    that appear in the other live input alone.
    """
    pairs = [c if isinstance(c, tuple) else (c, c) for c in on]
    if any(a != b for a, b in pairs):
        keys = [f"join_key_{i}" for i in range(len(pairs))]
        left = renamed_side(left, dict(zip([a for a, _ in pairs], keys)))
        right = renamed_side(right, dict(zip([b for _, b in pairs], keys)))
        on = keys
    on = list(on)
    for s in (left, right):
        if not set(on) <= set(s.version_key):
            raise ValueError("a version key must contain the join columns")
    if policy == "touched":
        probe_left = probe_right = lookup.keys_of(left.live, right.live, on=on)
    elif policy == "unmatched":
        lk, rk = lookup.keys_of(left.live, on=on), lookup.keys_of(right.live, on=on)
        probe_left, probe_right = rk.join(lk, on, "left_anti"), lk.join(rk, on, "left_anti")
    else:
        raise ValueError(f"unknown backfill policy {policy!r}")

    def side_latest(s: ChangeSide, probe: DataFrame) -> DataFrame:
        log = s.live if s.history is None else lookup.backfill(s.live, s.history, probe, on=on, dedupe=False)
        return latest_versions(log, list(s.version_key), seq=s.seq, op=s.op)

    lt = side_latest(left, probe_left).alias("l")
    rt = side_latest(right, probe_right).alias("r")
    cond = None
    for c in on:
        e = F.col(f"l.{c}") == F.col(f"r.{c}")
        cond = e if cond is None else cond & e
    cols = ([F.col(f"l.{c}").alias(n) for n, c in left.select.items()]
            + [F.col(f"r.{c}").alias(n) for n, c in right.select.items()])
    return lt.join(rt, cond).select(*cols)


def decode_side(lines: DataFrame, columns: Mapping[str, str], history: DataFrame | None,
                version_key: Sequence[str], select: Mapping[str, str]) -> ChangeSide:
    """A change side decoded from comma-separated lines by a column-to-type map.

    Lines that do not decode under the map (too few fields, or a typed
    field that is not of its type) are left out, as the fixed decoders do.
    """
    live = decode.decode_by_schema(lines, columns, strict=True)
    hist = None if history is None else history.select(*[F.col(c).cast(t).alias(c) for c, t in columns.items()])
    return ChangeSide(live, hist, version_key, select)


def run_job_descriptions(tables: Mapping[str, Mapping[str, str]], key_map: Mapping[str, Mapping],
                         graph: Mapping[str, Mapping], read: Callable[[str, str], DataFrame]) -> dict[str, DataFrame]:
    """The result of every node of a job graph, as ``{node: DataFrame}``.

    A ``join`` node is a change join of two inputs. A ``match`` node is a plain
    join of two tables ``on`` columns that both have. A table may be the result
    of another node: nodes run after those they read, in whatever order the
    graph lists them.

    ``tables``: ``{table: {column: type}}`` in field order.
    ``key_map``: ``{table: {"history": its history table, "col": [join columns],
    "version_key": [columns]}}``; the version key defaults to the join columns.
    ``graph``: ``{node: {"op": "join", "input": [{"type": "topic"|"table", "topic": table}, ...],
    "select": {output: "table.column"}}}``;
    a ``match`` node also has ``"on": [columns]``.
    ``read(kind, name)`` returns the lines of a topic (``kind="topic"``, a
    ``value`` column) or a stored table (``kind="table"``).
    """
    out: dict[str, DataFrame] = {}
    read_stored = read

    def read(kind: str, name: str) -> DataFrame:
        return out[name] if kind == "table" and name in graph else read_stored(kind, name)

    needs = {node: {i["topic"] for i in spec["input"] if i.get("type") == "table" and i["topic"] in graph}
             for node, spec in graph.items()}
    for node in TopologicalSorter(needs).static_order():
        spec = graph[node]
        inputs = spec["input"]
        if len(inputs) != 2:
            raise ValueError(f"node {node}: a join takes two inputs")
        if spec.get("op", "join") == "match":
            (one, left), (other, right) = [(i["topic"], read("table", i["topic"])) for i in inputs]
            same = reduce(and_, [left[c] == right[c] for c in spec["on"]])
            columns = [(o, *c.split(".", 1)) for o, c in spec["select"].items()]
            out[node] = left.join(right, same).select(*[(left if t == one else right)[c].alias(o) for o, t, c in columns])
            continue
        if spec.get("op", "join") != "join":
            raise ValueError(f"node {node}: a node is a 'join' or a 'match'")
        sides = []
        for inp in inputs:
            name = inp["topic"]
            keys = key_map[name]
            on = list(keys["col"])
            hist_name = keys.get("history")
            history = read("table", hist_name) if hist_name else None
            select = {o: c.split(".", 1)[1] for o, c in spec["select"].items() if c.split(".", 1)[0] == name}
            version_key = list(keys.get("version_key", on))
            if inp.get("type", "topic") == "topic":
                sides.append(decode_side(read("topic", name), tables[name], history, version_key, select))
            else:
                live = read("table", name).select(*tables[name].keys())
                sides.append(ChangeSide(live, history, version_key, select))
        on = list(key_map[inputs[0]["topic"]]["col"])
        joined = change_join(sides[0], sides[1], on, spec.get("policy", "touched"))
        out[node] = joined.select(*spec["select"].keys())
    return out


def load_descriptions(text: str) -> tuple[dict, dict, dict]:
    """Table, key-map and graph descriptions from one JSON document with those three members."""
    doc = json.loads(text)
    return doc["tables"], doc["keys"], doc["graph"]


def warehouse_reader(spark: SparkSession, folder: str) -> Callable[[str, str], DataFrame]:
    """Input callback over a warehouse folder: topics are landed message tables."""
    def read(kind: str, name: str) -> DataFrame:
        t = read_table(spark, folder, name)
        return t.select("value") if kind == "topic" else t
    return read


def _levy_payer_description() -> str:
    return resources.files("changeyard.plans").joinpath("levy_detail_job.json").read_text()


def cdc_join_generic_job(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse detail built by the configurable change join from argument specs."""
    tables, keys, graph = load_descriptions(_levy_payer_description())
    read = warehouse_reader(spark, folder)
    node = graph["levy_detail"]
    select = node["select"]

    def side(name: str) -> ChangeSide:
        sel = {o: c.split(".", 1)[1] for o, c in select.items() if c.startswith(name + ".")}
        return decode_side(read("topic", name), tables[name], read("table", keys[name]["history"]),
                           keys[name].get("version_key", keys[name]["col"]), sel)

    return change_join(side("payer_changes"), side("levy_changes"), ["reg_id"]).select(*select.keys())


def metadata_job_runner_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run every node of the packaged job description; returns the node outputs with a ``node`` column."""
    tables, keys, graph = load_descriptions(_levy_payer_description())
    outs = run_job_descriptions(tables, keys, graph, warehouse_reader(spark, folder))
    frames = [df.withColumn("node", F.lit(n)) for n, df in outs.items()]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def prior_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current detail rows beside the total their taxpayer had before the live changes, by a graph of two joins."""
    tables, keys, graph = load_descriptions(_levy_payer_description())
    detail = {column: f"levy_detail.{column}" for column in S.DETAIL_COLUMNS}
    graph = {"with_prior_total": {"op": "match", "on": ["taxpayer_id"],
                                  "input": [{"type": "table", "topic": "levy_detail"}, {"type": "table", "topic": "prior_totals"}],
                                  "select": {**detail, "prior_total": "prior_totals.tax_amount"}},
             "levy_detail": graph["levy_detail"]}
    stored = warehouse_reader(spark, folder)
    prior = payer_total_bootstrap_job(spark, folder)

    def read(kind: str, name: str) -> DataFrame:
        return prior if name == "prior_totals" else stored(kind, name)

    return run_job_descriptions(tables, keys, graph, read)["with_prior_total"]
