"""Job registry. A job is a public function in ``MODULES`` whose first two parameters are ``(spark, data_dir)``."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from lexiloom.plans import (
    audience,
    book_sentiment,
    books,
    correlations,
    keywords,
    loading,
    measurements,
    networks,
    phrases,
    post_sentiment,
    posts,
    search,
    studies,
    topic_sentiment,
    topics,
    unspaced,
    word_weights,
)
from lexiloom.streaming import bounded, index
from lexiloom.streaming import posts as post_streams

Job = Callable[..., DataFrame]

MODULES = (
    studies,
    loading,
    search,
    posts,
    unspaced,
    topics,
    word_weights,
    post_sentiment,
    topic_sentiment,
    audience,
    books,
    keywords,
    book_sentiment,
    phrases,
    networks,
    correlations,
    measurements,
    post_streams,
    bounded,
    index,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = {name: job for module in MODULES for name, job in discover_jobs(module).items()}
