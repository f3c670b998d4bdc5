"""Document fingerprints that can be subtracted to identify changed paragraphs.

A fingerprint is an invertible Bloom lookup table, or IBLT (Goodrich and Mitzenmacher, 2011;
Eppstein et al., "What's the Difference?", 2011), of the text's paragraph digests. Each digest is
inserted into several cells, each storing a count, the XOR of its digests and the XOR of their
checksums. Subtracting two IBLTs cancels all shared paragraphs, regardless of their number. The
result is decoded by peeling: a pure cell holds exactly one digest, and removing that digest can
make further cells pure.

Implemented entirely with column expressions, so it needs no shuffle or Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swaptally.functions.columns import ColumnOrName
from swaptally.llm.expressions import let, or_empty, make_struct

# Longer lines are split into several paragraphs so a long text never reduces to a single digest.
PARAGRAPH_CHARS = 256

# Each digest maps to one cell in each of four subtables, using three of its high bits per subtable.
_NUM_SUBTABLES = 4
_CELL_BITS = 3
NUM_CELLS = _NUM_SUBTABLES << _CELL_BITS

_DIGEST_BITS = 62
_SPLIT_BITS = 2
_EMPTY_DIGESTS_SQL = "CAST(array() AS array<long>)"


def paragraph_digests(text: ColumnOrName) -> Column:
    """Return the distinct digests of a text's paragraphs (its whitespace-trimmed lines).

    Null or blank text has no digests. Paragraph order and duplicates do not affect the digest set.
    """
    return F.array_distinct(F.transform(_split_paragraphs(text), paragraph_digest))


def lookup_paragraphs(text: ColumnOrName, digests: ColumnOrName) -> Column:
    """Return the distinct paragraphs that match `digests`, in document order.

    Digests not found in the text are ignored. Returns null if `digests` is null.
    """

    def select_matches(paragraphs: Column, text_digests: Column) -> Column:
        # Sorting puts each requested digest directly before its paragraph, avoiding a search.
        requested = F.transform(
            digests, lambda digest: make_struct(digest=digest, place=F.lit(-1))
        )
        indexed = F.transform(
            text_digests, lambda digest, i: make_struct(digest=digest, place=i)
        )
        positions = let(
            F.sort_array(F.concat(requested, indexed)), find_match_positions
        )
        return F.transform(
            F.sort_array(positions), lambda position: paragraphs[position]
        )

    def find_match_positions(entries: Column) -> Column:
        def is_match(entry: Column, i: Column) -> Column:
            return (entry["place"] >= 0) & (
                F.get(entries, i - 1)["digest"] == entry["digest"]
            )

        return F.filter(entries, is_match)["place"]

    distinct = F.array_distinct(_split_paragraphs(text))
    return let(
        distinct,
        lambda items: select_matches(items, F.transform(items, paragraph_digest)),
    )


def paragraph_digest(paragraph: Column) -> Column:
    """Return the digest that identifies a paragraph in a diff."""
    return F.shiftrightunsigned(F.xxhash64(paragraph), 64 - _DIGEST_BITS)


def fingerprint(text: ColumnOrName) -> Column:
    """Return a text's 32-cell IBLT serialized as a string. Equal texts have equal fingerprints."""
    return let(paragraph_digests(text), lambda digests: _format(_build_iblt(digests)))


def fingerprint_difference(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Return a struct of `removed` and `added` digests, using only two stored fingerprints.

    Returns null if the diff exceeds the IBLT's capacity of about twenty paragraphs.
    """
    return _peel(_subtract_iblt(_parse_fingerprint(old), _parse_fingerprint(new)))


def compare_texts(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Diff two texts into a struct of `removed` and `added` digests, `attempts` and `likeness`.

    The first attempt subtracts the two fingerprints. If decoding fails, the digests are split by
    their low bits into four buckets with one IBLT each. Buckets that fail are split again, so the
    full diff is always recovered.

    `likeness` is the Jaccard similarity of the two paragraph sets, or 1 if both are empty.
    """

    def summarize(pair: Column, diff: Column) -> Column:
        union_size = F.size(pair["old"]) + F.size(diff["added"])
        intersection_size = F.size(pair["old"]) - F.size(diff["removed"])
        return make_struct(
            removed=F.sort_array(diff["removed"]),
            added=F.sort_array(diff["added"]),
            attempts=diff["attempts"],
            likeness=F.when(union_size == 0, 1.0).otherwise(
                intersection_size / union_size
            ),
        )

    digest_pair = make_struct(old=paragraph_digests(old), new=paragraph_digests(new))
    return let(
        digest_pair,
        lambda pair: let(_reconcile(pair), lambda diff: summarize(pair, diff)),
    )


def compare_versions(df: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Add `old_fingerprint`, `new_fingerprint` and `difference` (see `compare_texts`) columns.

    Null text is treated as empty, and long texts are not truncated. Rows are processed
    independently, so duplicates get identical results and empty input gives empty output. Existing
    columns are preserved unless they share a name with an output column.
    """
    columns = {
        "old_fingerprint": fingerprint(old_col),
        "new_fingerprint": fingerprint(new_col),
    }
    return df.withColumns({**columns, "difference": compare_texts(old_col, new_col)})


def _split_paragraphs(text: ColumnOrName) -> Column:
    pattern = rf"\S(?:[^\n]{{0,{PARAGRAPH_CHARS - 2}}}\S)?"
    return F.regexp_extract_all(or_empty(text), F.lit(pattern), 0)


def _reconcile(digest_pair: Column) -> Column:
    """Diff the `old` and `new` digests, splitting undecodable buckets on additional bits."""

    def try_decode(bucket: Column) -> Column:
        may_fit = F.abs(F.size(bucket["old"]) - F.size(bucket["new"])) <= NUM_CELLS
        diff = F.when(
            may_fit,
            _peel(
                _subtract_iblt(_build_iblt(bucket["old"]), _build_iblt(bucket["new"]))
            ),
        )
        return make_struct(part=bucket, found=diff)

    def split_bucket(bucket: Column, bits_used: Column) -> Column:
        def filter_side(side: str, bucket_id: Column) -> Column:
            def is_in_bucket(digest: Column) -> Column:
                remaining_bits = F.call_function("shiftright", digest, bits_used)
                return remaining_bits.bitwiseAND((1 << _SPLIT_BITS) - 1) == bucket_id

            return F.filter(bucket[side], is_in_bucket)

        bucket_ids = F.lit(list(range(1 << _SPLIT_BITS)))
        return F.transform(
            bucket_ids,
            lambda i: make_struct(old=filter_side("old", i), new=filter_side("new", i)),
        )

    def update_state(state: Column, results: Column, bits_used: Column) -> Column:
        diffs = F.array_compact(results["found"])
        failed = F.filter(results, lambda result: result["found"].isNull())["part"]
        return make_struct(
            parts=F.flatten(
                F.transform(failed, lambda bucket: split_bucket(bucket, bits_used))
            ),
            removed=F.concat(state["removed"], F.flatten(diffs["removed"])),
            added=F.concat(state["added"], F.flatten(diffs["added"])),
            attempts=state["attempts"] + 1,
        )

    def step(state: Column, bits_used: Column) -> Column:
        decode_results = F.transform(state["parts"], try_decode)
        next_state = let(
            decode_results, lambda results: update_state(state, results, bits_used)
        )
        return F.when(F.size(state["parts"]) == 0, state).otherwise(next_state)

    empty = F.expr(_EMPTY_DIGESTS_SQL)
    initial = make_struct(
        parts=F.array(digest_pair), removed=empty, added=empty, attempts=F.lit(0)
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(_DIGEST_BITS), F.lit(_SPLIT_BITS)), initial, step
    )


def _peel(cells: Column) -> Column:
    """Decode an IBLT difference into `removed` and `added` digests, or null if decoding fails."""

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (
            cell["check"] == _checksum(cell["digest"])
        )

    def get_digests(pure_cells: Column, sign: int) -> Column:
        return F.array_distinct(
            F.filter(pure_cells, lambda cell: cell["count"] == sign)["digest"]
        )

    def remove_decoded(state: Column, decoded: Column) -> Column:
        next_state = make_struct(
            cells=_subtract_iblt(
                state["cells"], _build_iblt(decoded["removed"], decoded["added"])
            ),
            removed=F.concat(state["removed"], decoded["removed"]),
            added=F.concat(state["added"], decoded["added"]),
            done=F.lit(False),
        )
        no_progress = F.size(decoded["removed"]) + F.size(decoded["added"]) == 0
        return F.when(no_progress, state.withField("done", F.lit(True))).otherwise(
            next_state
        )

    def step(state: Column, _: Column) -> Column:
        pure_cells = F.filter(state["cells"], is_pure)
        decoded = let(
            pure_cells,
            lambda cells: make_struct(
                removed=get_digests(cells, 1), added=get_digests(cells, -1)
            ),
        )
        return F.when(state["done"], state).otherwise(
            let(decoded, lambda diff: remove_decoded(state, diff))
        )

    def finish(state: Column) -> Column:
        # A checksum collision yields a spurious digest that appears with both signs, so exclude it.
        return F.when(
            F.forall(state["cells"], lambda cell: cell == _empty_cell()),
            make_struct(
                removed=F.array_except(state["removed"], state["added"]),
                added=F.array_except(state["added"], state["removed"]),
            ),
        )

    empty = F.expr(_EMPTY_DIGESTS_SQL)
    initial = make_struct(cells=cells, removed=empty, added=empty, done=F.lit(False))
    return F.aggregate(F.sequence(F.lit(1), F.lit(NUM_CELLS)), initial, step, finish)


def _build_iblt(digests: Column, negative_digests: Column | None = None) -> Column:
    """Build IBLT cells by inserting `digests` and subtracting any `negative_digests`."""

    def update_cell(
        cell: Column, selector: Column, candidates: Column, sign: int
    ) -> Column:
        def add_digest(acc: Column, digest: Column) -> Column:
            return make_struct(
                count=acc["count"] + sign,
                digest=acc["digest"].bitwiseXOR(digest),
                check=acc["check"].bitwiseXOR(_checksum(digest)),
            )

        matching = F.filter(
            candidates,
            lambda digest: digest.bitwiseAND(selector["mask"]) == selector["bits"],
        )
        return F.aggregate(matching, cell, add_digest)

    def build_cell(selector: Column) -> Column:
        cell = update_cell(_empty_cell(), selector, digests, 1)
        return (
            cell
            if negative_digests is None
            else update_cell(cell, selector, negative_digests, -1)
        )

    shifts = [
        _DIGEST_BITS - _CELL_BITS * (subtable + 1) for subtable in range(_NUM_SUBTABLES)
    ]
    selectors = (
        f"named_struct('mask', {(1 << _CELL_BITS) - 1 << shift}L, 'bits', {cell << shift}L)"
        for shift in shifts
        for cell in range(1 << _CELL_BITS)
    )
    return F.transform(F.expr(f"array({', '.join(selectors)})"), build_cell)


def _subtract_iblt(left_cells: Column, right_cells: Column) -> Column:
    def subtract(left: Column, right: Column) -> Column:
        return make_struct(
            count=left["count"] - right["count"],
            digest=left["digest"].bitwiseXOR(right["digest"]),
            check=left["check"].bitwiseXOR(right["check"]),
        )

    return F.zip_with(left_cells, right_cells, subtract)


def _format(cells: Column) -> Column:
    def format_cell(cell: Column) -> Column:
        return F.concat_ws(
            ":", *(F.hex(cell[name]) for name in ("count", "digest", "check"))
        )

    return F.array_join(F.transform(cells, format_cell), " ")


def _parse_fingerprint(serialized: ColumnOrName) -> Column:
    def parse_cell(text: Column) -> Column:
        count, digest, checksum = (
            F.conv(F.split_part(text, F.lit(":"), F.lit(field)), 16, 10).cast("long")
            for field in (1, 2, 3)
        )
        return make_struct(
            count=count.cast("int"), digest=digest, check=checksum.cast("int")
        )

    return F.transform(F.split(serialized, " "), parse_cell)


def _checksum(digest: Column) -> Column:
    return F.shiftrightunsigned(F.hash(digest), 1)


def _empty_cell() -> Column:
    return F.expr("named_struct('count', 0, 'digest', 0L, 'check', 0)")
