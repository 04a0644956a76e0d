"""Publish provider responses as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.feeds import union_feeds
from skyledger.plans.ingest import Publisher
from skyledger.streaming.runner import start_foreach_batch


def publish_feeds(
    current: DataFrame,
    history: DataFrame,
    publisher: Publisher,
    progress_path: str,
    every: str | None = None,
    *,
    configured_name: bool = False,
    pass_poles: bool = True,
) -> StreamingQuery:
    """Publish both response streams to one topic, storing rejected rows with a reason."""

    def publish_batch(responses: DataFrame, batch_name: str) -> None:
        publisher.publish_responses(responses, batch=batch_name)

    feeds = union_feeds(
        current, history, configured_name=configured_name, pass_poles=pass_poles
    )
    return start_foreach_batch(feeds, publish_batch, progress_path, every)
