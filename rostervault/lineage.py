"""Load run metadata and row-level lineage columns."""

from dataclasses import dataclass, field
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rostervault.functions.times import timestamp_ntz_literal


@dataclass(frozen=True)
class Load:
    """A single run of a load job.

    Tables record the names of their committed loads. To resume an interrupted job, rerun it
    with the same name; completed steps are skipped.
    """

    name: str = field(default_factory=lambda: f"load-{uuid4().hex[:12]}")
    time: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(tzinfo=None)
    )
    source: str = "s3"

    @property
    def batch_id(self) -> str:
        """The load timestamp at second precision, used to tag rejected rows."""
        return f"{self.time:%Y%m%d_%H%M%S}"

    def stamp(self, df: DataFrame) -> DataFrame:
        """Set the ``load_dt`` and ``load_src`` lineage columns."""
        return df.withColumns(
            {"load_dt": timestamp_ntz_literal(self.time), "load_src": lit(self.source)}
        )
