"""Reference file fingerprints and manifests, using hashlib and arbitrary-precision integers."""

import hashlib
import math
import posixpath

from tests.support import table_rows


def sha3(content):
    return hashlib.sha3_256(content).hexdigest()


def key(digest):
    return math.prod(int(digit, 16) + 1 for digit in digest)


def load_visible_files(folder):
    rows = table_rows(folder, "stored_files")
    return {
        path: content
        for path, content, _ in rows
        if not posixpath.basename(path).startswith(".")
    }


def compute_manifest(contents, salt="salt"):
    sorted_digests = sorted((key(digest), digest) for digest in map(sha3, contents))
    return sha3(("".join(digest for _, digest in sorted_digests) + salt).encode())


def compute_folder_manifests(folder, salt="salt"):
    folders = {
        posixpath.dirname(path): [] for path, _, _ in table_rows(folder, "stored_files")
    }
    for path, content in load_visible_files(folder).items():
        folders[posixpath.dirname(path)].append(content)
    return [
        (name, len(contents), compute_manifest(contents, salt))
        for name, contents in folders.items()
    ]
