"""Read ZIP archives from a table of landed files. Each is opened by the task processing its row."""

import codecs
import errno
import io
import lzma
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame

from roadlake.operators.tasks import flat_map_rows
from roadlake.storage import FileDigest, FileStore, digest, is_safe_relative_path

ARCHIVE_SUFFIX = ".zip"
MEMBERS_SCHEMA = (
    "archive_path string, member string, status string, landed_path string, size_bytes bigint,"
    " sha256 string"
)
XML_MEMBER_SCHEMA = "file_path string, problem string, xml_text string"

# Exceptions that reading a corrupt in-memory archive can raise.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Error codes for a path that is too long or is used as both a file and a directory.
_INVALID_PATH_ERRNOS = (errno.ENAMETOOLONG, errno.ENOTDIR, errno.EISDIR, errno.EEXIST)

_DECLARED_ENCODING = re.compile(rb"""<\?xml[^>]*?\sencoding\s*=\s*["']([\w.-]+)["']""")


def unpack_members(
    archives_df: DataFrame,
    destination: FileStore,
    quarantine_store: FileStore,
    in_place: bool = False,
) -> DataFrame:
    """Extract members to their archive's directory in ``destination``, returning a row for each.

    A member is marked ``unsafe`` if its path escapes that directory, and ``failed`` if its path is
    invalid or, with ``in_place``, could overwrite an archive. Neither is written. A corrupt archive
    is copied to ``quarantine_store`` and produces one row. Writes are idempotent and happen lazily,
    when the result is computed.
    """

    def extract_archive(file_path: str, file_bytes: bytes) -> Iterator[dict]:
        archive = _open_verified_archive(file_bytes)
        if archive is None:
            if is_safe_relative_path(file_path):
                quarantine_store.put(file_path, io.BytesIO(file_bytes))
            yield {"archive_path": file_path, "member": "", "status": "corrupt"}
            return
        for name in dict.fromkeys(archive.namelist()):
            if name.endswith("/"):
                continue
            landed_path = f"{posixpath.dirname(file_path)}/{name}"
            is_safe_path = is_safe_relative_path(name) and is_safe_relative_path(
                landed_path
            )
            is_allowed_name = name and not (
                in_place and posixpath.normpath(name).endswith(ARCHIVE_SUFFIX)
            )
            file_digest = None
            if is_safe_path and is_allowed_name:
                with archive.open(name) as member:
                    file_digest = _try_put_member(destination, landed_path, member)
            result = {"status": "extracted", "landed_path": landed_path}
            if file_digest is None:
                with archive.open(name) as member:
                    result, file_digest = {
                        "status": "failed" if is_safe_path else "unsafe"
                    }, digest(member)
            yield {
                "archive_path": file_path,
                "member": name,
                **result,
                **file_digest._asdict(),
            }

    return flat_map_rows(
        archives_df.select("file_path", "file_bytes"), extract_archive, MEMBERS_SCHEMA
    )


def read_xml_member(archives_df: DataFrame, member_name: str) -> DataFrame:
    """Decode one XML member per archive, returning ``file_path`` and ``xml_text`` or ``problem``."""

    def decode_member(file_path: str, file_bytes: bytes) -> Iterator[dict]:
        archive = _open_verified_archive(file_bytes)
        if archive is None:
            yield {"file_path": file_path, "problem": "corrupt"}
        elif member_name not in archive.namelist():
            yield {"file_path": file_path, "problem": "no_member"}
        else:
            xml_text = decode_xml(archive.read(member_name))
            error_code = "bad_encoding" if xml_text is None else None
            yield {"file_path": file_path, "problem": error_code, "xml_text": xml_text}

    archives_df = archives_df.select("file_path", "file_bytes")
    return flat_map_rows(archives_df, decode_member, XML_MEMBER_SCHEMA, batch_rows=8)


def read_xml_files(files_df: DataFrame) -> DataFrame:
    """Return the ``file_path`` and decoded ``xml_text`` of each uncompressed XML file."""

    def decode_file(file_path: str, file_bytes: bytes) -> Iterator[dict]:
        yield {"file_path": file_path, "xml_text": decode_xml(file_bytes)}

    schema = "file_path string, xml_text string"
    return flat_map_rows(
        files_df.select("file_path", "file_bytes"), decode_file, schema, batch_rows=8
    )


def decode_xml(content: bytes) -> str | None:
    """Decode XML bytes using their declared encoding, or return None if decoding fails."""
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        encoding = "utf-16"
    else:
        content = content.removeprefix(codecs.BOM_UTF8)
        encoding_match = _DECLARED_ENCODING.match(content)
        encoding = encoding_match[1].decode() if encoding_match else "utf-8"
    try:
        return content.decode(encoding)
    except (LookupError, UnicodeError):
        return None


def _try_put_member(store: FileStore, key: str, member: BinaryIO) -> FileDigest | None:
    try:
        return store.put(key, member)
    except OSError as error:
        if error.errno not in _INVALID_PATH_ERRNOS:
            raise
    return None


def _open_verified_archive(content: bytes) -> zipfile.ZipFile | None:
    """Open an archive and decompress every entry to verify its checksum. Return None if corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        for entry in archive.infolist():
            with archive.open(entry) as member:
                digest(member)
    except _CORRUPT_ARCHIVE_ERRORS:
        return None
    return archive
