"""Binary files in the shared folder, whatever store it lies in."""

from __future__ import annotations

from pyarrow import fs


class SharedFiles:
    """Opens files of one folder for writing whole and for reading ranges."""

    def __init__(self, folder: str, keep_open: int = 64):
        if ":/" in folder:
            self.store, self.folder = fs.FileSystem.from_uri(folder)
        else:
            self.store, self.folder = fs.LocalFileSystem(), folder
        self.keep_open, self.opened = keep_open, {}

    def create(self, name: str):
        """A new file to write; the folder is made when it is missing."""
        self.store.create_dir(self.folder, recursive=True)
        return self.store.open_output_stream(f"{self.folder}/{name}", compression=None)

    def read(self, name: str, offset: int, length: int) -> bytes:
        """``length`` bytes from ``offset``."""
        file = self.opened.get(name)
        if file is None:
            if len(self.opened) >= self.keep_open:
                self.opened.pop(next(iter(self.opened))).close()
            file = self.opened[name] = self.store.open_input_file(f"{self.folder}/{name}")
        return file.read_at(length, offset)
