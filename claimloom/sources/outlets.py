"""Publishing to fixed-path output folders that other tools read as plain Parquet."""

import json

from pyspark.sql import DataFrame

from claimloom.files import Folder
from claimloom.session import use_write_settings

_CONTENTS_FILE = "_contents.json"


class PublishTarget:
    """A fixed output ``folder`` whose content is staged, and later archived, in ``staging_folder``.

    New content is written in full and then renamed into place, so readers never see a mix of
    versions. Files added to the folder by other tools are preserved. Any interrupted step can be
    retried.
    """

    def __init__(self, folder: Folder, staging_folder: Folder) -> None:
        self.folder = folder
        self._backstage = staging_folder

    def publish(self, df: DataFrame) -> None:
        """Replace the folder's content with ``df``."""
        with self._backstage.brief_folder("draft") as staged:
            with use_write_settings(df.sparkSession):
                df.write.parquet(staged.path, compression="zstd")
            self.take(staged)

    def take(self, staged: Folder) -> None:
        """Move a folder written by this run into place. A missing folder is treated as empty."""
        self._list_contents(
            staged, staged.names(), self._backstage.new_folder("retired").name
        )
        if self.folder.exists():
            if not self.folder.has(_CONTENTS_FILE):
                self._list_contents(
                    self.folder, [], f"found-{len(self._backstage.names())}"
                )
            self.folder.move_to(
                self._backstage / _read_contents(self.folder)["retired_as"]
            )
        staged.move_to(self.folder)
        self._return_foreign_files()

    def free(self) -> list[Folder]:
        """Delete the archived folders written by this run, and return those from earlier runs."""
        self._return_foreign_files()
        archives = (self._backstage / name for name in self._backstage.names())
        remaining = (folder for folder in archives if not folder.remove_if_own())
        return [folder for folder in remaining if folder.names() != [_CONTENTS_FILE]]

    def _return_foreign_files(self) -> None:
        for archive in (self._backstage / name for name in self._backstage.names()):
            if archive.has(_CONTENTS_FILE):
                for name in set(archive.names()) - {
                    *_read_contents(archive)["files"],
                    _CONTENTS_FILE,
                }:
                    (archive / name).move_to(self.folder / name)

    @staticmethod
    def _list_contents(folder: Folder, files: list[str], archive_name: str) -> None:
        folder.publish_text(
            _CONTENTS_FILE, json.dumps({"files": files, "retired_as": archive_name})
        )


def _read_contents(folder: Folder) -> dict:
    return json.loads(folder.read_text(_CONTENTS_FILE))
