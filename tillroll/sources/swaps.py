"""Swap a partition folder for a staged one, such that an interrupted swap can be detected and resumed.

Readers skip folders whose names begin with an underscore.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillroll.sources import files

STAGING_FOLDER = "_staging"
SUPERSEDED_FOLDER = "_superseded"
MARKER_FOLDER = "_swapping"


class UnfinishedSwapError(RuntimeError):
    """Raised when a partition swap is in progress or was interrupted."""


@dataclass(frozen=True)
class PartitionSwap:
    """One attempt to publish a ``partition`` folder to a table. A marker file tracks a swap until it is closed."""

    spark: SparkSession
    location: str
    attempt: str
    partition: str

    def begin(self) -> None:
        """Move the staged folder into place. A new partition takes a single rename, so it needs no marker file."""
        if files.exists(self.spark, self._live):
            files.touch(self.spark, self._marker)
            self.move_folders()
        else:
            files.move_if_present(self.spark, self._in(STAGING_FOLDER), self._live)

    def move_folders(self) -> None:
        """Perform the swap's remaining folder renames."""
        if not files.exists(self.spark, self._in(SUPERSEDED_FOLDER)):
            files.move_if_present(self.spark, self._live, self._in(SUPERSEDED_FOLDER))
        files.move_if_present(self.spark, self._in(STAGING_FOLDER), self._live)

    def close(self) -> None:
        """Complete the swap by moving its marker file into the superseded folder."""
        files.move_if_present(
            self.spark, self._marker, f"{self._in(SUPERSEDED_FOLDER)}/_REPLACED"
        )

    @property
    def _live(self) -> str:
        return f"{self.location}/{self.partition}"

    @property
    def _marker(self) -> str:
        return f"{self.location}/{MARKER_FOLDER}/{self.attempt}+{self.partition}"

    def _in(self, subfolder: str) -> str:
        return f"{self.location}/{subfolder}/{self.attempt}/{self.partition}"


def list_open_swaps(spark: SparkSession, location: str) -> list[PartitionSwap]:
    return [
        PartitionSwap(spark, location, *marker.split("+"))
        for marker in files.find(spark, f"{location}/{MARKER_FOLDER}", "*")
    ]


def require_no_open_swap(spark: SparkSession, location: str) -> None:
    if swaps := list_open_swaps(spark, location):
        partitions = ", ".join(swap.partition for swap in swaps)
        raise UnfinishedSwapError(
            f"{partitions} of {location} is half replaced; declaring the table finishes that"
        )
