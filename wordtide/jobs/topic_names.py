"""Default topic names. Jobs are chained together through these shared topics."""

SOURCE_TOPIC = "source-topic"
SINK_TOPIC = "sink-topic"
LINE_TOPIC = "line-topic"
