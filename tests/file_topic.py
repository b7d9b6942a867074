"""A topic kept in a JSON file, with the consumer interface of a broker's client, for tests without a broker."""

import json
from collections import namedtuple

TopicPartition = namedtuple("TopicPartition", "topic partition")
Record = namedtuple("Record", "topic partition offset timestamp timestamp_type key value")


def store(path, partitions, expired=0):
    """Keep ``partitions`` (lists of values); the first ``expired`` records of each are gone."""
    with open(path, "w") as file:
        json.dump({"partitions": partitions, "expired": expired}, file)


class FileConsumer:
    """Serves at most three records a poll, and leaves out offsets whose value is null, as compaction does."""

    def __init__(self, bootstrap_servers, enable_auto_commit):
        with open(bootstrap_servers) as file:
            self.data = json.load(file)
        self.at = {}

    def partitions_for_topic(self, topic):
        return set(range(len(self.data["partitions"])))

    def beginning_offsets(self, places):
        return {p: self.data["expired"] for p in places}

    def end_offsets(self, places):
        return {p: len(self.data["partitions"][p.partition]) for p in places}

    def assign(self, places):
        self.at = dict.fromkeys(places)

    def seek(self, place, offset):
        self.at[place] = offset

    def position(self, place):
        return self.at[place]

    def poll(self, timeout_ms):
        (place, start), = self.at.items()
        values = self.data["partitions"][place.partition][start:start + 3]
        self.at[place] = start + len(values)
        found = [Record(*place, start + i, 1_772_409_600_000 + start + i, 0, None, value.encode())
                 for i, value in enumerate(values) if value is not None]
        return {place: found} if found else {}

    def close(self):
        self.at = {}
