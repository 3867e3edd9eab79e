"""The arrays on which a task grows and applies trees."""

import numpy as np
import pyarrow as pa
import pytest

from riskloom.models.task_trees import (
    EncodedRows,
    encode_rows,
    single_tree_votes,
)


@pytest.mark.parametrize(("levels", "code_bytes"), [(3, 1), (255, 1), (300, 2)])
def test_narrow_codes_tell_every_bin_and_level_apart(levels, code_bytes):
    bins, level = np.random.default_rng(0).integers(
        [[32], [levels + 1]], size=(2, 40_000)
    )
    indicators = pa.array([[code - 1] if code else [] for code in level])
    codes = encode_rows(pa.array(bins[:, None].tolist()), indicators, [levels])
    assert codes.itemsize == code_bytes

    labels = ((bins > 20) | (level == levels)).astype(np.int8)
    folds = np.arange(40_000) % 2
    deep, root = single_tree_votes(
        EncodedRows(codes, 1, labels, folds), 1.0 * folds, 2, [5, 0]
    )
    np.testing.assert_array_equal(deep, labels[folds == 0])
    np.testing.assert_allclose(root, labels[folds == 1].mean())
