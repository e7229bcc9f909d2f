"""Python workers reuse allocated memory across tasks."""

import pickle
import resource
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import numpy as np

from clickloom.models import blocks

BLOCK_BYTES = 8 * 2**20


def pages_fetched_after(first_task):
    """Run `first_task`, warm up, then count minor page faults over ten block pickle round trips."""

    def round_trip_blocks(num_blocks):
        for _ in range(num_blocks):
            pickle.loads(pickle.dumps(np.ones(BLOCK_BYTES, np.uint8), protocol=5))
        return resource.getrusage(resource.RUSAGE_SELF).ru_minflt

    first_task()
    baseline_faults = round_trip_blocks(3)
    return round_trip_blocks(10) - baseline_faults


def count_page_faults_in_new_worker(first_task):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(pages_fetched_after, first_task).result()


def boosting_task():
    blocks.add_up(0, np.ones(3))


def test_boosting_passes_reuse_block_memory():
    assert (
        count_page_faults_in_new_worker(boosting_task) * resource.getpagesize()
        < BLOCK_BYTES
    )
