"""The queries' input dataset: a folder of Parquet tables with site and plant data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from celltide import schemas
from celltide.runtime import new_scratch_path
from celltide.sources.replay import StoredTopics
from celltide.sources.topics import MESSAGES_PER_BATCH

BATCH_LIMIT_SETTING = "spark.celltide.messagesPerBatch"

TABLE_SCHEMAS = {
    "behavior_log": "filename STRING, line_no BIGINT, line STRING",
    "behavior_messages": schemas.MESSAGE_SCHEMA,
    "behavior_scan": schemas.SCANNED_ROW_SCHEMA,
    "rating_history": schemas.RATING_SCHEMA,
    "user_factors": "user_id BIGINT, features ARRAY<FLOAT>",
    "item_factors": "item_id BIGINT, features ARRAY<FLOAT>",
    "sensor_readings": schemas.READING_SCHEMA,
    "wear_readings": schemas.READING_SCHEMA,
    "alarm_levels": "tablename STRING, channel INT, alarm_level DOUBLE",
    "sensor_files": "filename STRING, line_no BIGINT, tablename STRING, line STRING",
    "manifest_keys": "filename STRING, rowkey STRING, registered_at TIMESTAMP_NTZ",
    "sensor_messages": schemas.MESSAGE_SCHEMA,
    "cell_versions": (
        "tablename STRING, rowkey STRING, family STRING, qualifier STRING, cell_value STRING,"
        " written_at TIMESTAMP_NTZ"
    ),
    "cell_csv": "line_no BIGINT, line STRING",
}

# Topic names and wide-column store table names used in the dataset.
BEHAVIOR_TOPIC = "behavior"
UPLOAD_TOPIC = "sensor_main"
SENSOR_TOPICS = (UPLOAD_TOPIC, "sensor_aux")
BEHAVIOR_TABLE = "site:behavior"
ASSET_TABLE = "plant:assets"
RIG_TABLE_PREFIX = "plant:rig"

# The length of the feature vectors in user_factors and item_factors.
SAVED_MODEL_RANK = 8


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables at ``<folder>/<name>.parquet``, each a file or a folder of files."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def topics(self, name: str) -> StoredTopics:
        """Expose a message table as replayable topics, using the session's batch size limit."""
        batch_limit = int(
            self.spark.conf.get(BATCH_LIMIT_SETTING, str(MESSAGES_PER_BATCH))
        )
        replay_path = new_scratch_path(self.spark, "replay")
        return StoredTopics(self.spark, self.path(name), replay_path, batch_limit)
