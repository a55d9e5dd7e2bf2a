"""Stateful processors that turn change streams into insert/delete changelogs.

Each processor keeps, per key, only what the result needs (the top sequence
and its records, a flag, or a few counters) and emits the difference between
the key's result before and after a micro-batch: withdrawn rows tagged ``D``
and added rows tagged ``I``. Replaying the emitted rows therefore gives the
batch answer over everything read so far, whatever the batching. Many keys
share a state entry (see :func:`changeyard.streaming.runner.state_entry`).
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Row
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from changeyard.schemas import DELETE, INSERT, LIVE_OP

LEVY_SIDE = "L"
PAYER_SIDE = "P"

# Record fields kept per side, besides the key (reg_id) and the sequence.
LEVY_RECORD = ("tax_amount", "item_code", "levy_id", "etl_date", "op")
PAYER_RECORD = ("taxpayer_id", "etl_date", "op")

#: Marks a registration of which nothing is known any more, so that what was published of it has to be looked up.
RESTART = "R"

DETAIL_OUT = ("taxpayer_id", "reg_id", "tax_amount", "levy_id", "item_code", "change")
LEVY_OUT = ("tax_amount", "item_code", "levy_id", "reg_id", "etl_date", "op", "seq", "change")


def _records(rows: Iterator[Row]) -> Iterator[list]:
    """The records that rows of ``entry`` and ``records`` hold."""
    for _, records in rows:
        yield from json.loads(records)


def _amount(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def _difference(before: list[tuple], after: list[tuple]) -> tuple[Iterable[tuple], Iterable[tuple]]:
    """The rows that ``before`` has more often than ``after``, and the other way round."""
    if before == after:
        return (), ()
    if len(before) < 2 and len(after) < 2:
        return before, after
    old, new = Counter(before), Counter(after)
    return (old - new).elements(), (new - old).elements()


class Versions:
    """The latest versions of one registration: for each side the highest sequence and the distinct records there."""

    def __init__(self, stored: dict | None = None):
        stored = stored or {}
        self.seq = {LEVY_SIDE: stored.get("levy_seq"), PAYER_SIDE: stored.get("payer_seq")}
        self.records = {LEVY_SIDE: {tuple(r) for r in stored.get("levy", ())},
                        PAYER_SIDE: {tuple(r) for r in stored.get("payer", ())}}
        self.published, self.expires = stored.get("published", False), stored.get("expires")

    def add(self, side: str, seq: int, record: tuple) -> None:
        top = self.seq[side]
        if top is None or seq > top:
            self.seq[side], self.records[side] = seq, {record}
        elif seq == top:
            self.records[side].add(record)

    def stored(self, reg_id: str) -> dict:
        # As lists, as they come back from JSON, so that an unchanged registration is equal to its stored self.
        levy, payer = ([list(r) for r in (records if len(records) < 2 else sorted(records, key=lambda r: [(x is None, x or "") for x in r]))]
                       for records in (self.records[LEVY_SIDE], self.records[PAYER_SIDE]))
        return {"reg_id": reg_id, "levy_seq": self.seq[LEVY_SIDE], "levy": levy, "payer_seq": self.seq[PAYER_SIDE],
                "payer": payer, "published": self.published, "expires": self.expires}


class LatestVersionJoin(StatefulProcessor):
    """Latest versions per registration on the levy and payer sides, and their join.

    Input rows, grouped by ``entry``: ``entry, records``, a JSON list of
    ``[arrived_ms, seq, [side, reg_id, ...]]``, with ``side`` 'L' or 'P' and the
    record fields of that side as texts. Per side the state is the highest sequence seen (whatever the flag,
    so a deleted registration keeps hiding older versions) and the distinct
    records at that sequence. The registrations of an entry are stored
    together, as JSON.

    Archived history comes as the initial state: one row per entry with
    ``versions``, that same JSON. Nothing is emitted for a registration before
    its first live change.

    ``emit="detail"`` emits the detail rows ``taxpayer_id, reg_id,
    tax_amount, levy_id, item_code, change``: every pair of a live payer
    record and a live levy record. ``emit="levy"`` emits the live levy
    records themselves: ``tax_amount, item_code, levy_id, reg_id, etl_date,
    op, seq, change``.

    With ``idle_ms`` a registration is deleted from the state once the stream's
    time is that far past its last change, whether it comes back or not. An
    entry has one timer, for the first of its registrations to go. A
    registration without state first emits a row of only its ``reg_id`` and
    the change ``RESTART``.
    """

    def __init__(self, emit: str = "detail", idle_ms: int | None = None):
        if emit not in ("detail", "levy"):
            raise ValueError("emit must be 'detail' or 'levy'")
        self.names = DETAIL_OUT if emit == "detail" else LEVY_OUT
        self.idle_ms = idle_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.versions = handle.getValueState("versions", "versions string, timer long")

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.versions.update((initialState["versions"], None))

    def _load(self) -> tuple[dict[str, dict], int | None]:
        text, timer = self.versions.get() or ("[]", None)
        return {v["reg_id"]: v for v in json.loads(text)}, timer

    def _store(self, known: dict[str, dict], timer: int | None, fired: bool = False) -> None:
        """Write the entry, with its timer set to the first registration that expires."""
        first = min((v["expires"] for v in known.values() if v.get("expires") is not None), default=None)
        if first != timer:
            if timer is not None and not fired:
                self.handle.deleteTimer(timer)
            if first is not None:
                self.handle.registerTimer(first)
        if known:
            self.versions.update((json.dumps(list(known.values())), first))
        else:
            self.versions.clear()

    def _output(self, reg_id: str, of: Versions) -> list[tuple]:
        live_levy = [r for r in of.records[LEVY_SIDE] if r[4] == LIVE_OP]
        if self.names == LEVY_OUT:
            return [(_amount(r[0]), r[1], r[2], reg_id, r[3], r[4], of.seq[LEVY_SIDE]) for r in live_levy]
        return [(p[0], reg_id, _amount(r[0]), r[2], r[1]) for p in of.records[PAYER_SIDE] if p[2] == LIVE_OP for r in live_levy]

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        known, timer = self._load()
        touched: dict[str, Versions] = {}
        for arrived_ms, seq, (side, reg_id, *record) in _records(rows):
            new = touched.get(reg_id)
            if new is None:
                new = touched[reg_id] = Versions(known.get(reg_id))
            new.add(side, seq, tuple(record))
            if self.idle_ms is not None and arrived_ms is not None:
                new.expires = max(new.expires or 0, arrived_ms + self.idle_ms)
        before, changed = {}, False
        for reg_id, new in touched.items():
            before[reg_id] = known.get(reg_id)
            new.published = True
            known[reg_id] = new.stored(reg_id)
            changed = changed or known[reg_id] != before[reg_id]
        if changed:
            self._store(known, timer)
        out = Row(*self.names)
        for reg_id, new in touched.items():
            old = before[reg_id]
            if self.idle_ms is not None and old is None:
                yield out(*(reg_id if n == "reg_id" else RESTART if n == "change" else None for n in self.names))
            if old == known[reg_id]:
                continue
            shown = self._output(reg_id, Versions(old)) if old and old.get("published") else []
            for rows_, change in zip(_difference(shown, self._output(reg_id, new)), (DELETE, INSERT)):
                for row in rows_:
                    yield out(*row, change)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        known, timer = self._load()
        now = max(expiredTimerInfo.getExpiryTimeInMs(), timerValues.getCurrentWatermarkInMs() - 1)
        self._store({r: v for r, v in known.items() if v.get("expires") is None or v["expires"] > now}, timer, fired=True)
        return iter([])

    def close(self) -> None:
        pass


class PendingOrphans(StatefulProcessor):
    """Levy records of registrations with no payer change seen yet (a streamed anti-join).

    Input rows, grouped by ``entry``: ``entry, records``, a JSON list of
    ``[reg_id]`` for a payer change and ``[reg_id, levy]`` for a levy record,
    itself a JSON text. A distinct levy record is emitted with ``I`` while no
    payer change of its registration has been seen, and withdrawn with ``D``
    when one arrives; afterwards the registration's levies are never emitted.
    The levies of a registration may be dealt out to several entries, if its
    payer changes go to all of them.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("payers_seen", "reg_ids string")
        self.pending = handle.getValueState("pending_records", "records string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        seen, pending = (json.loads(stored[0]) if (stored := state.get()) else None for state in (self.seen, self.pending))
        seen, pending = set(seen or ()), {reg_id: set(texts) for reg_id, texts in pending or ()}
        partners: set = set()
        arrived: dict[str | None, set[str]] = {}
        for reg_id, *levy in _records(rows):
            if not levy:
                partners.add(reg_id)
                arrived.pop(reg_id, None)
            elif reg_id not in seen and reg_id not in partners:
                arrived.setdefault(reg_id, set()).add(levy[0])
        partners -= seen
        withdrawn = {reg_id: pending.pop(reg_id) for reg_id in partners & pending.keys()}
        added = {reg_id: texts - pending.get(reg_id, set()) for reg_id, texts in arrived.items()}
        if partners:
            self.seen.update((json.dumps(list(seen | partners)),))
        if withdrawn or any(added.values()):
            for reg_id, texts in added.items():
                pending.setdefault(reg_id, set()).update(texts)
            self.pending.update((json.dumps([[reg_id, list(texts)] for reg_id, texts in pending.items()]),))
        out = Row(*LEVY_OUT)
        for found, change in ((withdrawn, DELETE), (added, INSERT)):
            for reg_id, texts in found.items():
                for text in texts:
                    amount, item_code, levy_id, etl_date, op, seq = json.loads(text)
                    yield out(_amount(amount), item_code, levy_id, reg_id, etl_date, op, None if seq is None else int(seq), change)

    def close(self) -> None:
        pass


class RetractingSum(StatefulProcessor):
    """Grouped sum over a changelog: ``I`` rows add, ``D`` rows subtract.

    Input rows, grouped by ``entry``: ``entry, records``, a JSON list of
    ``[key, value, change]`` as texts, with a number, possibly NULL, as value.
    ``key_type`` turns the text of a key back into its value. The
    state holds for each key of the entry the signed row count, the signed count of
    non-NULL values and the exact sum, so an emptied group is told apart
    from a total of zero. When the total changes the old total is emitted
    with ``D`` (if the group existed) and the new one with ``I`` (if the
    group still has rows).
    """

    def __init__(self, key_name: str = "key", value_name: str = "value", key_type: type = str):
        self.names, self.key_type = (key_name, value_name, "change"), key_type

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.sums = handle.getValueState("sums", "sums string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        stored = self.sums.get()
        sums = {k: (n_rows, n_vals, Decimal(total)) for k, n_rows, n_vals, total in json.loads(stored[0])} if stored else {}
        before: dict[str | None, tuple] = {}
        for k, value, change in _records(rows):
            n_rows, n_vals, total = sums.get(k, (0, 0, Decimal(0)))
            before.setdefault(k, (n_rows > 0, total if n_vals > 0 else None))
            sign = 1 if change == INSERT else -1 if change == DELETE else 0
            sums[k] = (n_rows + sign, n_vals, total) if value is None else (n_rows + sign, n_vals + sign, total + sign * Decimal(value))
        after = {k: (sums[k][0] > 0, sums[k][2] if sums[k][1] > 0 else None) for k in before}
        self.sums.update((json.dumps([[k, n_rows, n_vals, str(total)] for k, (n_rows, n_vals, total) in sums.items() if n_rows or n_vals]),))
        out = Row(*self.names)
        for k, old in before.items():
            if old != after[k]:
                value = None if k is None else self.key_type(k)
                if old[0]:
                    yield out(value, old[1], DELETE)
                if after[k][0]:
                    yield out(value, after[k][1], INSERT)

    def close(self) -> None:
        pass


class PairCounter(StatefulProcessor):
    """Counts the pairs an equi-join of two streams forms, without forming them.

    Input rows, grouped by ``entry``: ``entry, records``, a JSON list of
    ``[value, side, users]`` as texts, with the join value, the side ('a' or
    'b') and the user of side-a rows. The state
    holds for each join value of the entry the number of side-b rows and the
    number of side-a rows of each user. Each micro-batch emits, per side-a
    user, how many new pairs the batch formed: new a-rows pair with all
    b-rows so far, and old a-rows with the new b-rows.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.counts = handle.getValueState("counts", "counts string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        stored = self.counts.get()
        known = {value: (b, dict(a)) for value, b, a in json.loads(stored[0])} if stored else {}
        b_new, a_new = Counter(), {}
        for value, side, users in _records(rows):
            if side == "b":
                b_new[value] += 1
            else:
                a_new.setdefault(value, Counter())[users] += 1
        pairs = Counter()
        for value in b_new.keys() | a_new.keys():
            b_old, a_rows = known.get(value, (0, {}))
            if b_new[value]:
                for users, n in a_rows.items():
                    pairs[users] += n * b_new[value]
            b_rows = b_old + b_new[value]
            for users, n in a_new.get(value, {}).items():
                pairs[users] += n * b_rows
                a_rows[users] = a_rows.get(users, 0) + n
            known[value] = (b_rows, a_rows)
        self.counts.update((json.dumps([[value, b, list(a.items())] for value, (b, a) in known.items()]),))
        out = Row("users", "pairs")
        for users, n in pairs.items():
            if n:
                yield out(None if users is None else int(users), n)

    def close(self) -> None:
        pass


class SeenOffsets(StatefulProcessor):
    """Passes each message offset on once, however often it is delivered.

    Input frames, grouped by a run of offsets of one topic partition, have a
    ``msg_offset``. The state is the sorted borders of the ranges seen so far
    (a start, the end after it, the next start, ...), so it grows with the gaps
    between offsets and not with the messages.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.borders = handle.getValueState("borders", "borders binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        stored = self.borders.get()
        borders = np.frombuffer(bytes(stored[0]), np.int64) if stored else np.empty(0, np.int64)
        known = borders
        for frame in rows:
            # An offset inside a range has an odd number of borders at or below it.
            seen = np.searchsorted(borders, frame["msg_offset"].to_numpy(), side="right") % 2 == 1
            new = frame[~seen].drop_duplicates("msg_offset")
            if len(new):
                borders = add_offsets(borders, new["msg_offset"].to_numpy())
                yield new
        if borders is not known:
            self.borders.update((borders.tobytes(),))

    def close(self) -> None:
        pass


def add_offsets(borders: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Borders of the ranges with distinct ``offsets`` added, none of which lies in a range yet."""
    # Where one range ends and the next one starts, both borders go.
    every, times = np.unique(np.concatenate([borders, offsets, offsets + 1]), return_counts=True)
    return every[times == 1]
