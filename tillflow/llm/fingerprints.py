"""Subtractable document fingerprints based on invertible Bloom lookup tables (IBLTs) of paragraphs.

Each distinct paragraph's digest is inserted into three cells of a small IBLT, called a sketch.
Subtracting one version's sketch from another's cancels any number of shared paragraphs. The
difference is decoded by peeling: a pure cell holds a single recoverable digest, and removing that
digest from its other cells exposes more pure cells (Eppstein, Goodrich, Uyeda and Varghese, "What's
the difference?", 2011). If peeling stalls, the sketches were too small for the difference, and
decoding is retried with larger ones.

Everything is implemented as row-level Spark SQL expressions, with no Python UDFs or shuffles.
Sketches are sparse: they store only non-empty cells, sorted by cell index.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_WIDTH = 16

_NUM_SUBTABLES = 3
_GROWTH_FACTOR = 4
_MAX_CELLS = 1 << 40
_MAX_PEELING_PASSES = 48


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so that it is evaluated once, however often `body` references it."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def _make_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _make_cell(*fields: Column) -> Column:
    index, count, digest_xor, checksum_xor = (field.cast("long") for field in fields)
    return _make_struct(
        place=index, count=count, digests=digest_xor, checks=checksum_xor
    )


def _checksum(digest: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(digest), 16)


def _entries(digest: Column, count: Column, width: Column) -> Column:
    """Build a digest's cell entries, one per subtable. The hash is salted with `width`."""
    indices = [
        i * width + F.pmod(F.xxhash64(digest, width + i), width)
        for i in range(_NUM_SUBTABLES)
    ]
    return F.array(
        *[_make_cell(index, count, digest, _checksum(digest)) for index in indices]
    )


def _aggregate_cells(entries: Column) -> Column:
    """Aggregate entries by cell into a sketch, summing counts and XORing digests and checksums."""

    def merge(acc: Column, entry: Column) -> Column:
        xored = [acc[name].bitwiseXOR(entry[name]) for name in ("digests", "checks")]
        return _make_cell(entry["place"], acc["count"] + entry["count"], *xored)

    def reduce_by_cell(ordered: Column) -> Column:
        def mark_group_start(entry: Column, index: Column) -> Column:
            return F.when(
                ~entry["place"].eqNullSafe(F.get(ordered, index - 1)["place"]), index
            )

        def reduce_group(start: Column, next_start: Column) -> Column:
            tail_size = F.coalesce(next_start, F.size(ordered)) - start - 1
            return F.aggregate(
                F.slice(ordered, start + 2, tail_size), F.get(ordered, start), merge
            )

        return _let(
            F.filter(
                F.transform(ordered, mark_group_start), lambda index: index.isNotNull()
            ),
            lambda starts: F.transform(
                starts, lambda start, i: reduce_group(start, F.get(starts, i + 1))
            ),
        )

    def is_non_empty(cell: Column) -> Column:
        return (cell["count"] != 0) | (cell["digests"] != 0) | (cell["checks"] != 0)

    return F.filter(_let(F.sort_array(entries), reduce_by_cell), is_non_empty)


def split_paragraphs(text: Column | str, separator: str = r"\R") -> Column:
    """Split text into trimmed, non-empty paragraphs, on line breaks by default."""
    parts = F.split(F.coalesce(text, F.lit("")), separator)
    return F.array_remove(F.transform(parts, lambda part: F.trim(part)), "")


def paragraph_digests(text: Column | str, separator: str = r"\R") -> Column:
    """Return the 64-bit digest of each distinct paragraph."""
    return F.array_distinct(
        F.transform(split_paragraphs(text, separator), lambda part: F.xxhash64(part))
    )


def build_sketch(digests: Column, width: Column | int = DEFAULT_WIDTH) -> Column:
    """Build a sketch from distinct digests, using three subtables of `width` cells each."""
    width = F.lit(width).cast("long")
    return _aggregate_cells(
        F.flatten(
            F.transform(digests, lambda digest: _entries(digest, F.lit(1), width))
        )
    )


def subtract_sketches(left: Column, right: Column) -> Column:
    """Subtract `right` from `left`. Digests only in `left` get count 1; only in `right`, -1."""

    def negate(cell: Column) -> Column:
        return _make_cell(
            cell["place"], -cell["count"], cell["digests"], cell["checks"]
        )

    return _aggregate_cells(F.concat(left, F.transform(right, negate)))


def _pure_cell_digests(cells: Column) -> Column:
    """Return the distinct digests in pure (single-digest) cells, with their signed counts."""

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (
            cell["checks"] == _checksum(cell["digests"])
        )

    def deduplicate_sorted(items: Column) -> Column:
        return F.filter(items, lambda item, i: ~item.eqNullSafe(F.get(items, i - 1)))

    pure = F.filter(cells, is_pure)
    signed = F.transform(
        pure, lambda cell: _make_struct(digest=cell["digests"], count=cell["count"])
    )
    return _let(F.sort_array(signed), deduplicate_sorted)


def peel(difference: Column, width: Column | int = DEFAULT_WIDTH) -> Column:
    """Decode a sketch difference into `removed` and `added` digests and a `complete` flag."""
    width = F.lit(width).cast("long")

    def make_state(cells: Column, decoded: Column) -> Column:
        return _let(
            cells,
            lambda sketch: _make_struct(
                cells=sketch, lone=_pure_cell_digests(sketch), found=decoded
            ),
        )

    def peel_pass(state: Column, _: Column) -> Column:
        removals = F.transform(
            state["lone"], lambda item: _entries(item["digest"], -item["count"], width)
        )
        cells = _aggregate_cells(F.concat(state["cells"], F.flatten(removals)))
        next_state = make_state(cells, F.concat(state["found"], state["lone"]))
        return F.when(F.size(state["lone"]) == 0, state).otherwise(next_state)

    def finalize(state: Column) -> Column:
        def get_digests(count: int) -> Column:
            return F.sort_array(
                F.filter(state["found"], lambda x: x["count"] == count)["digest"]
            )

        return _make_struct(
            removed=get_digests(1),
            added=get_digests(-1),
            complete=F.size(state["cells"]) == 0,
        )

    initial = make_state(
        difference, F.array().cast("array<struct<digest:long,count:long>>")
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_PEELING_PASSES)), initial, peel_pass, finalize
    )


def reconcile(old: Column, new: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Diff two arrays of distinct digests, retrying with larger sketches until peeling completes.

    Returns a struct with the `removed` and `added` digests, a `complete` flag, the final sketch
    `width`, and `likeness`: the Jaccard similarity of the paragraph sets, or 1 if both are empty.
    """
    widths = [width]
    while widths[-1] < _MAX_CELLS:
        widths.append(widths[-1] * _GROWTH_FACTOR)

    def compare(pair: Column) -> Column:
        before, after = pair["old"], pair["new"]

        def try_decode(state: Column, size: Column) -> Column:
            too_small = _NUM_SUBTABLES * size < F.abs(F.size(before) - F.size(after))
            peeled = peel(
                subtract_sketches(
                    build_sketch(before, size), build_sketch(after, size)
                ),
                size,
            )
            attempt = _make_struct(peeled=peeled, width=size)
            return F.when(state["peeled"]["complete"] | too_small, state).otherwise(
                attempt
            )

        def finalize(state: Column) -> Column:
            changes = {
                name: state["peeled"][name] for name in ("removed", "added", "complete")
            }
            intersection_size = F.size(before) - F.size(changes["removed"])
            jaccard = F.try_divide(
                intersection_size, F.size(before) + F.size(changes["added"])
            )
            return _make_struct(
                **changes,
                width=state["width"],
                likeness=F.coalesce(jaccard, F.lit(1.0)),
            )

        peeled_schema = "struct<removed:array<long>,added:array<long>,complete:boolean>"
        initial = F.lit(None).cast(f"struct<peeled:{peeled_schema},width:long>")
        return F.aggregate(
            F.lit(widths).cast("array<long>"), initial, try_decode, finalize
        )

    return _let(_make_struct(old=old, new=new), compare)


def encode_fingerprint(sketch: Column) -> Column:
    """Serialize a sketch as a square-bracketed string with four hexadecimal fields per cell."""

    def format_cell(cell: Column) -> Column:
        hex_fields = [
            F.hex(cell[name]) for name in ("place", "count", "digests", "checks")
        ]
        return F.concat_ws(":", *hex_fields)

    return F.concat(
        F.lit("["), F.array_join(F.transform(sketch, format_cell), " "), F.lit("]")
    )


def decode_fingerprint(fingerprint: Column | str) -> Column:
    """Parse a stored fingerprint into a sketch that can be subtracted and peeled."""

    def parse_cell(cell: Column) -> Column:
        return _make_cell(
            *[F.conv(F.split(cell, ":")[field], 16, -10) for field in range(4)]
        )

    return F.transform(
        F.regexp_extract_all(fingerprint, F.lit("[0-9A-F:]+"), 0), parse_cell
    )


def fingerprint_documents(docs: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Return each row's `doc_id` and a `fingerprint` of at most `3 * width` cells.

    Texts with the same set of paragraphs have the same fingerprint. Null or empty text produces
    `[]`. Other columns are ignored, and empty input produces empty output.
    """
    sketch = build_sketch(paragraph_digests("text"), width)
    return docs.select("doc_id", encode_fingerprint(sketch).alias("fingerprint"))


def compare_versions(
    df: DataFrame,
    version_cols: list[str],
    keep_cols: list[str] | None = None,
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Compare each row's `text` with the other versions in `version_cols`.

    Returns `keep_cols` (`doc_id` by default), the text's `fingerprint`, and one struct per version
    column, under the same name, with that version's `fingerprint` and `changes` from `reconcile`.
    Texts are never truncated, nulls are treated as empty, and two empty texts have similarity 1.
    Each row is compared independently, including duplicates. Other columns are ignored, and empty
    input produces empty output.
    """
    passthrough = F.struct(*(keep_cols or ["doc_id"])).alias("kept")
    digests = F.array(
        *[paragraph_digests(name) for name in ("text", *version_cols)]
    ).alias("digests")
    base, *others = (F.col("digests")[index] for index in range(len(version_cols) + 1))

    def to_fingerprint(version_digests: Column) -> Column:
        return encode_fingerprint(build_sketch(version_digests, width)).alias(
            "fingerprint"
        )

    comparisons = [
        F.struct(
            to_fingerprint(other), reconcile(base, other, width).alias("changes")
        ).alias(name)
        for name, other in zip(version_cols, others)
    ]
    return df.select(passthrough, digests).select(
        "kept.*", to_fingerprint(base), *comparisons
    )
