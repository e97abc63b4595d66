"""Helpers for writing the inputs and reading the outputs of file-based jobs."""

from pathlib import Path


def write_file(path: Path, *lines: str, end: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())
    return str(path)


def parts(output_dir: Path) -> list[list[str]]:
    """Return the lines of each part file in an output directory."""
    return [
        part_file.read_bytes().decode().split("\n")[:-1]
        for part_file in sorted(output_dir.glob("part-*"))
    ]


def read_output_lines(output_dir: Path) -> list[str]:
    """Return the sorted lines of all part files in an output directory."""
    return sorted(line for part_lines in parts(output_dir) for line in part_lines)
