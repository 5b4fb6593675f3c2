"""Record jobs over a landed keyed record topic (``entity_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import records as R
from marketlake.session import new_location
from marketlake.sources import tables, topic


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic.replay_topic(spark, tables.table_path(base_dir, "entity_records"))


def records_valid(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Bounded replay of the record topic: id, name and message of every valid
    record. Each record is classified once into a durable table; invalid ones
    are written from it to a quarantine table and the valid ones returned."""
    classified = tables.write_table(R.classify_records(_records(spark, base_dir)), new_location(spark, "classified_records"))
    tables.write_table(R.invalid_of(classified), quarantine or new_location(spark, "record_quarantine"))
    return R.valid_of(classified)


def records_invalid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Present but invalid records with their reason, written to a quarantine table."""
    bad = R.invalid_records(_records(spark, base_dir))
    return tables.write_table(bad, new_location(spark, "record_quarantine"))


def records_validation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row check of the replayed topic: empty, valid and invalid by reason."""
    return R.validation_summary(_records(spark, base_dir))


def entity_latest_upsert(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Upsert the topic into an entity table keyed by id; a newer record replaces
    an older one, never the reverse. Each run replays the topic from its earliest
    offset, so the largest count of an id's records is the complete one."""
    latest = R.latest_per_id(R.valid_records_timed(_records(spark, base_dir)))
    path = table or new_location(spark, "entities")
    return tables.merge_by_key(
        spark, path, latest, keys=["id"], order=["updated_at", "partition", "offset"], largest=["versions"]
    )


def entity_history(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Full name history per id, merged into a history table keyed by (id, version).
    New records close or renumber the stored versions that they follow or precede."""
    path = table or new_location(spark, "entity_history")
    valid = R.valid_records_timed(_records(spark, base_dir))
    history = R.extend_history(tables.read_merge_table(spark, path), valid)
    return tables.write_version(spark, path, history).drop("partition", "offset")


def entity_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish valid records to a clean topic as keyed JSON records."""
    encoded = R.encode_entities(R.valid_records_timed(_records(spark, base_dir)))
    stored = tables.write_table(encoded, new_location(spark, "entity_publish"))
    topic.write_topic(stored, new_location(spark, "entity_topic"), topic="entities")
    return stored


def record_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode valid records, write them to a topic, replay it from the earliest
    to the latest offset and decode them again."""
    encoded = R.encode_entities(R.valid_records_timed(_records(spark, base_dir)))
    target = new_location(spark, "round_trip_topic")
    topic.write_topic(encoded, target, topic="entities")
    return R.decode_entities(topic.replay_topic(spark, target))
