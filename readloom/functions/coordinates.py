"""Column expressions for contig ordering, chromosome buckets, positions and regions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, greatest, least, sequence

# Human chromosomes in karyotype order. Each autosome has its own bucket; chrX, chrY and chrM share the 23rd.
AUTOSOMES = [f"chr{number}" for number in range(1, 23)]
CHROMOSOMES = [*AUTOSOMES, "chrX", "chrY", "chrM"]
SHARED_BUCKET = "chr23"
BUCKETS = [*AUTOSOMES, SHARED_BUCKET]

MAX_POSITION = 999_999_999
REGION_WIDTH = 1000


def _to_sql_list(names: list[str]) -> str:
    return ", ".join(f"'{name}'" for name in names)


def contig_rank() -> Column:
    """Return the contig's rank in karyotype order. Other contigs share the next rank, and nulls sort last."""
    other_rank = len(CHROMOSOMES) + 1
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {rank}" for rank, name in enumerate(CHROMOSOMES, 1)
    )
    return expr(
        f"CASE contig {when_clauses} ELSE if(contig IS NULL, {other_rank + 1}, {other_rank}) END"
    )


def chr_bucket() -> Column:
    """Return the contig's bucket, or null if the contig is not in `CHROMOSOMES`."""
    return expr(
        f"CASE WHEN contig IN ({_to_sql_list(AUTOSOMES)}) THEN contig "
        f"WHEN contig IN ({_to_sql_list(CHROMOSOMES)}) THEN '{SHARED_BUCKET}' END"
    )


def all_buckets() -> Column:
    """Return an array of the 23 bucket names."""
    return expr(f"array({_to_sql_list(BUCKETS)})")


def is_valid_position(pos: Column) -> Column:
    """Return whether `pos` is a valid 1-based contig position."""
    return pos.between(1, MAX_POSITION)


def bin_index(pos: Column, width: int | Column) -> Column:
    """Return the 0-based index of the bin of size `width` that contains `pos`."""
    return floor((pos.cast("bigint") - 1) / width)


def overlapping_bins(start: Column, end: Column, width: int | Column) -> Column:
    """Return the indices of all bins of size `width` that overlap the closed interval [start, end]."""
    return sequence(bin_index(start, width), bin_index(end, width))


def region_index(pos: Column) -> Column:
    """Return the index of the 1000-base region that contains `pos`."""
    return bin_index(pos, REGION_WIDTH).cast("int")


def overlap_length(
    start: Column | str,
    end: Column | str,
    other_start: Column | str,
    other_end: Column | str,
):
    """Return the overlap length of two closed intervals; zero or negative if they are disjoint."""
    return least(end, other_end) - greatest(start, other_start) + 1
