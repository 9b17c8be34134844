"""Library test suite. The test matrices are tiny, so extra NumPy threads would only compete with Spark's."""

import os

os.environ.setdefault("OMP_NUM_THREADS", "1")
