"""Load configuration: warehouse location, JSON sources and the policy for invalid records."""

import tomllib
from dataclasses import dataclass
from enum import StrEnum


class RejectPolicy(StrEnum):
    """How a load handles a rejected record. The record is always quarantined."""

    SKIP_RECORD = "skip_record"
    SKIP_FILE = "skip_file"
    ABORT = "abort"


@dataclass(frozen=True)
class Settings:
    """Settings for a load. Locations can be any URI that Spark can read.

    Attributes:
        log_data: Directory or glob of JSON Lines files, or a Parquet archive of their lines.
        log_path_map: JSON file or Parquet table with the JSONPath for each log column.
        song_data: Directory or glob of single-object JSON files, or a Parquet archive of them.
        warehouse: Root directory of the warehouse tables.
        on_reject: Policy for handling rejected records.
    """

    log_data: str
    log_path_map: str
    song_data: str
    warehouse: str
    on_reject: RejectPolicy = RejectPolicy.SKIP_RECORD

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Load settings from the top-level keys of a local TOML file."""
        with open(path, "rb") as file:
            config = tomllib.load(file)
        on_reject = RejectPolicy(config.pop("on_reject", cls.on_reject))
        return cls(**config, on_reject=on_reject)
