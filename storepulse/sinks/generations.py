"""Generations: replacing stored data without deleting anything.

A table or job folder holds numbered generations. A run first claims a number
that no other run has, then writes its folder, then marks it as finished;
readers only ever see the finished generation with the largest number. An
interrupted run leaves the previous one current, and of two overlapping runs
the one that claimed its number later wins. Older generations stay on storage
for an operator to remove.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from storepulse.sinks.files import create_once, numbers_in


def claim_generation(spark: SparkSession, root: str) -> int:
    """A generation number under ``root`` that this call alone has got."""
    number = max(numbers_in(spark, f"{root}/_claimed"), default=0) + 1
    while not create_once(spark, f"{root}/_claimed/{number}"):
        number += 1
    return number


def finish_generation(spark: SparkSession, root: str, generation: int) -> None:
    """Show ``generation`` to readers; a later one that is finished already stays current."""
    create_once(spark, f"{root}/_finished/{generation}")


def current_generation(spark: SparkSession, root: str) -> int:
    """The current generation under ``root``; 0 until one is finished."""
    return max(numbers_in(spark, f"{root}/_finished"), default=0)


def generation_folder(root: str, generation: int) -> str:
    return f"{root}/generation={generation}"


def start_new_generation(spark: SparkSession, root: str) -> int:
    """Claim and return a new generation under ``root`` that is current at once."""
    generation = claim_generation(spark, root)
    finish_generation(spark, root, generation)
    return generation
