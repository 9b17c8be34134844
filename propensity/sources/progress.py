"""Progress checkpointing that lets long-running jobs resume after an interruption."""

import hashlib
import io
import logging
import math
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa

from propensity.sources.folders import Folder

log = logging.getLogger(__name__)

Part = TypeVar("Part", int, str)

# Throttle large checkpoints: after a save above this size, skip further saves for this multiple of its duration.
_LARGE_STATE_BYTES, _WORK_PER_SAVE = 4 << 20, 10


class SolverCheckpoint:
    """Checkpoint of a solver's state after a pass, stored as records that all have the same array fields.

    Saves alternate between two files, so an interrupted write loses only that pass. For large states, passes that
    are cheap to recompute are not saved. Without a folder, nothing is persisted.
    """

    def __init__(self, folder: Folder | None, stamp: str):
        self._folder, self._stamp = folder, stamp
        self.passes, self._due = 0, -math.inf

    def save(self, records: Iterable[Sequence[np.ndarray]]) -> None:
        """Increment the pass counter and save the state, unless throttled."""
        self.passes += 1
        if self._folder is None or (start_time := time.monotonic()) < self._due:
            return
        fields, buffer = list(zip(*records)), io.BytesIO()
        lengths = [list(map(len, arrays)) for arrays in fields]
        np.savez(
            buffer,
            *map(np.concatenate, fields),
            lengths=lengths,
            stamp=self._stamp,
            passes=self.passes,
        )
        compressed = pa.compress(buffer.getvalue(), "zstd", True)
        self._folder.write_bytes(f"state-{self.passes % 2}.npz.zst", compressed)
        if len(compressed) > _LARGE_STATE_BYTES:
            self._due = start_time + (1 + _WORK_PER_SAVE) * (
                time.monotonic() - start_time
            )

    def load(self) -> list[list[np.ndarray]]:
        """Load the records of the latest intact checkpoint for the same inputs, or an empty list if there is none."""
        archives = [
            archive
            for slot in range(2)
            if (archive := self._read(slot)) and archive["stamp"] == self._stamp
        ]
        if not archives:
            return []
        latest = max(archives, key=lambda archive: archive["passes"])
        self.passes = int(latest["passes"])
        log.info("%s goes on after pass %d", self._folder.root, self.passes)
        field_offsets = latest["lengths"].cumsum(axis=1)[:, :-1]
        fields = [
            np.split(latest[f"arr_{field_index}"], offsets)
            for field_index, offsets in enumerate(field_offsets)
        ]
        return list(map(list, zip(*fields)))

    def _read(self, slot: int) -> Mapping[str, np.ndarray] | None:
        compressed = (
            self._folder.read_bytes(f"state-{slot}.npz.zst") if self._folder else b""
        )
        try:
            return np.load(
                io.BytesIO(pa.input_stream(pa.py_buffer(compressed), "zstd").read())
            )
        except (OSError, EOFError):
            return None


@dataclass(frozen=True)
class Progress:
    """Caches each completed part as JSON with a fingerprint of its inputs. Without a folder, nothing is persisted."""

    folder: Folder | None = None
    stamp: str = ""

    def within(self, name: str, *inputs: Any) -> "Progress":
        """Return a tracker for one search; results are reused only if ``inputs`` (settings, data checksum) match."""
        if self.folder is None:
            return self
        return Progress(
            self.folder.child(name),
            hashlib.sha256(repr((self.stamp, inputs)).encode()).hexdigest(),
        )

    def solver_state(self) -> SolverCheckpoint:
        """Return the checkpoint that stores one solver's state between passes."""
        return SolverCheckpoint(self.folder, self.stamp)

    def complete(
        self,
        parts: Sequence[Part],
        compute: Callable[[Sequence[Part]], Mapping[Part, Any]],
    ) -> dict[Part, Any]:
        """Return the result of every part, computing all uncached parts in a single call to ``compute``."""
        results = {part: self._recall(part) for part in parts}
        if pending_parts := [
            part for part, result in results.items() if result is None
        ]:
            for part, result in compute(pending_parts).items():
                results[part] = result
                self._remember(part, result)
        return results

    def once(self, part: str, compute: Callable[[], Any]) -> Any:
        """Return the result of a single part, computing it only if it is not cached."""
        return self.complete([part], lambda _: {part: compute()})[part]

    def _recall(self, part: Part) -> Any:
        entry = self.folder and self.folder.read_note(str(part))
        if not entry:
            return None
        if entry["stamp"] != self.stamp:
            # Invalidate the stale entry, since the files it refers to are about to be overwritten.
            self._remember(part, None)
            return None
        if entry["result"] is not None:
            log.info("%s in %s is already finished", part, self.folder.root)
        return entry["result"]

    def _remember(self, part: Part, result: Any) -> None:
        if self.folder:
            self.folder.write_note(str(part), {"stamp": self.stamp, "result": result})
