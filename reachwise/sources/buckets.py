"""Hash-bucketed storage that lets key lookups read only the relevant partitions.

A bucket ID is the leading bits of the key's hash, and the number of bits scales with the size of
each write. This lets a table grow while writes of different sizes can still be queried together:
a key's bucket ID in a smaller write is a prefix of its bucket ID in a larger one.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachwise.sources.folder import Folder

ROWS_PER_BUCKET = 1_000_000
# Caps the partitions per write and the bucket IDs that a lookup collects to the driver.
MAX_BITS = 16

_COLUMN = "key_bucket"
_DESCRIPTION = "_buckets.json"


@dataclass(frozen=True)
class Buckets:
    """Bucket spec for one write: the ``key`` column, hash ``bits`` and non-empty bucket IDs."""

    key: str
    bits: int
    filled: Sequence[int] = ()

    @classmethod
    def sized(cls, key: str, n_rows: int) -> "Buckets":
        """Create a bucket spec sized for approximately ``n_rows`` rows."""
        return cls(
            key, min(math.ceil(math.log2(max(n_rows / ROWS_PER_BUCKET, 1))), MAX_BITS)
        )

    @classmethod
    def of(cls, folder: Folder) -> "Buckets | None":
        """Load the bucket spec from ``folder``, or return ``None`` if it has none."""
        metadata_file = folder / _DESCRIPTION
        return (
            cls(**json.loads(metadata_file.read_text()))
            if metadata_file.exists()
            else None
        )

    def write(self, rows: DataFrame, folder: Folder) -> None:
        """Write one partition per bucket, rebalancing to split skewed buckets across tasks."""
        data_folder = folder / "rows"
        if self.bits:
            bucketed_df = rows.withColumn(_COLUMN, self._number()).hint(
                "rebalance", _COLUMN
            )
            bucketed_df.write.partitionBy(_COLUMN).parquet(data_folder.path)
        else:
            rows.write.parquet(data_folder.path)
        bucket_ids = (name.partition(f"{_COLUMN}=")[2] for name in data_folder.names())
        written_spec = replace(
            self, filled=sorted(int(bucket_id) for bucket_id in bucket_ids if bucket_id)
        )
        (folder / _DESCRIPTION).write_text(json.dumps(asdict(written_spec)))

    def holding(self, keys: DataFrame) -> list[int]:
        """Return the distinct bucket IDs that ``keys`` hash to."""
        return [
            bucket_id
            for (bucket_id,) in keys.select(self._number()).distinct().collect()
        ]

    def _number(self) -> Column:
        return F.shiftrightunsigned(F.xxhash64(self.key), 64 - self.bits)


def get_pruned_data_paths(
    writes: Sequence[Folder], keys: DataFrame | None = None
) -> list[str]:
    """Return the data paths for ``writes``, skipping buckets that cannot contain any of ``keys``.

    Pruning happens before Spark lists files, so skipped buckets incur no listing or scan cost.
    """
    specs = [Buckets.of(folder) for folder in writes]
    finest_spec = max(filter(None, specs), key=lambda spec: spec.bits, default=None)
    can_prune = (
        keys is not None
        and finest_spec
        and finest_spec.bits
        and finest_spec.key in keys.columns
    )
    lookup_bucket_ids = finest_spec.holding(keys) if can_prune else None
    paths = []
    for folder, spec in zip(writes, specs):
        if not spec or not spec.bits:
            paths.append(f"{folder.path}/rows")
            continue
        bucket_ids = set(spec.filled)
        if can_prune:
            bucket_ids &= {
                bucket_id >> finest_spec.bits - spec.bits
                for bucket_id in lookup_bucket_ids
            }
        paths += (
            f"{folder.path}/rows/{_COLUMN}={bucket_id}"
            for bucket_id in sorted(bucket_ids)
        )
    return paths
