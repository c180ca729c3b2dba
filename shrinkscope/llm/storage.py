"""Tables and files that several executors must see, kept in the cluster's shared folder."""

from __future__ import annotations

import posixpath

from pyarrow import fs

from shrinkscope.session import keep, shared_folder

__all__ = ["filesystem", "keep", "publish", "shared_folder"]


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that a URI or absolute path names, and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def publish(store: fs.FileSystem, unfinished: str, final: str) -> None:
    """Give a completely written file its final name, so that readers never see half of one."""
    store.create_dir(posixpath.dirname(final), recursive=True)
    store.move(unfinished, final)
