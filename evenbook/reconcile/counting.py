"""Matches one partition's rows by counting keys in NumPy arrays, which avoids a sort per pass."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from evenbook.operators.tasks import runs_in_tasks

_ROWS_PER_BATCH = 10_000


@runs_in_tasks
def mark_partition(
    rules: Sequence[Mapping], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace ``_sits_out`` and ``_cents`` with the match columns.

    Rows that can match must be in the same partition. Each rule holds the fields of an enabled
    pass, plus an ``opens`` flag that is true if carried rows skip it. The output is grouped by
    ledger and match status, so that readers can skip data pages in the written files.
    """
    if not (batches := [batch for batch in batches if batch.num_rows]):
        return
    table = pa.Table.from_batches(batches)
    key_columns = sorted({"card", *[rule["key"] for rule in rules]})
    card_codes = _factorize(
        pa.chunked_array(
            [chunk for column in key_columns for chunk in table[column].chunks]
        )
    )
    amount_codes = np.tile(_factorize(table["_cents"]), len(key_columns))
    date_codes = _factorize(table["business_date"])
    codes_by_column = dict(
        zip(
            key_columns,
            np.split(_factorize_pairs(card_codes, amount_codes), len(key_columns)),
            strict=True,
        )
    )
    is_pending = _to_mask(pc.and_(table["card"].is_valid(), table["amount"].is_valid()))
    is_carried = _to_mask(table["_sits_out"])
    is_matched = np.zeros(len(table), bool)
    pass_no, peers, partners = np.zeros((3, len(table)), np.int64)
    destination_by_row = np.full(len(table), -1)

    def get_eligible_indices(rule: Mapping, ledger: str, column: str) -> np.ndarray:
        has_key = (
            table[column].is_valid()
            if rule["blank_pairs"]
            else pc.not_equal(table[column], "")
        )
        is_eligible = is_pending & _to_mask(
            pc.and_(pc.equal(table["ledger"], ledger), has_key)
        )
        if rule["same_date"]:
            is_eligible &= _to_mask(table["business_date"].is_valid())
        return np.flatnonzero(
            is_eligible & ~is_carried if rule["opens"] else is_eligible
        )

    for rule in rules:
        origins = get_eligible_indices(rule, rule["origin"], rule["key"])
        destinations = get_eligible_indices(rule, rule["destination"], "card")
        key_codes = np.concatenate(
            [
                codes_by_column[rule["key"]][origins],
                codes_by_column["card"][destinations],
            ]
        )
        if rule["same_date"]:
            key_codes = _factorize_pairs(
                key_codes, date_codes[np.concatenate([origins, destinations])]
            )
        keys_by_side, num_keys = (
            np.split(key_codes, [len(origins)]),
            key_codes.max(initial=0) + 1,
        )
        counts = [
            np.bincount(side_keys, minlength=num_keys) for side_keys in keys_by_side
        ]
        destination_by_key = np.full(num_keys, -1)
        destination_by_key[keys_by_side[1]] = np.where(
            counts[1][keys_by_side[1]] == 1, destinations, -1
        )
        for indices, side_keys, own_counts, other_counts in zip(
            (origins, destinations), keys_by_side, counts, counts[::-1]
        ):
            has_match = other_counts[side_keys] > 0
            matched_indices = indices[has_match]
            matched_keys = side_keys[has_match]
            pass_no[matched_indices], destination_by_row[matched_indices] = (
                rule["number"],
                destination_by_key[matched_keys],
            )
            peers[matched_indices], partners[matched_indices] = (
                own_counts[matched_keys],
                other_counts[matched_keys],
            )
            is_pending[matched_indices], is_matched[matched_indices] = False, True

    order = np.lexsort((is_carried, _factorize(table["ledger"]), is_matched))
    is_unmatched = ~is_matched[order]
    lookup_indices = pa.array(
        destination_by_row[order], mask=destination_by_row[order] < 0
    )
    destination_table = table.select(["id", "business_date"]).take(lookup_indices)
    lacks_destination = lookup_indices.is_null()
    fields = [
        destination_table["id"].cast(pa.int64()).combine_chunks(),
        destination_table["business_date"].combine_chunks(),
    ]
    match_columns = {
        "pass_no": pa.array(pass_no[order], pa.int32(), mask=is_unmatched),
        "peers": pa.array(peers[order], mask=is_unmatched),
        "partners": pa.array(partners[order], mask=is_unmatched),
        "destination": pa.StructArray.from_arrays(
            fields, destination_table.column_names, mask=lacks_destination
        ),
    }
    marked_table = table.drop_columns(["_sits_out", "_cents"]).take(order)
    for name, values in match_columns.items():
        marked_table = marked_table.append_column(name, values)
    yield from marked_table.to_batches(_ROWS_PER_BATCH)


def _factorize(values: pa.ChunkedArray) -> np.ndarray:
    """Encode each distinct value, including null, as a zero-based integer code."""
    encoded = values.combine_chunks().dictionary_encode(null_encoding="encode")
    return encoded.indices.to_numpy().astype(np.int64)


def _factorize_pairs(first_codes: np.ndarray, second_codes: np.ndarray) -> np.ndarray:
    """Encode each distinct pair of codes as a single zero-based integer code."""
    return _factorize(pa.chunked_array([first_codes << 32 | second_codes]))


def _to_mask(condition: pa.ChunkedArray) -> np.ndarray:
    return condition.fill_null(False).to_numpy()
