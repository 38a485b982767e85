"""Per-file raster reductions that run inside Python workers.

Each function maps Arrow record batches of raster rows (a ``content`` binary
column plus pass-through columns) to batches of small result rows. A file is
decoded once, reduced in float64 and dropped; pixels never leave the task.
The module depends only on NumPy and PyArrow and is shipped to workers by
value, so executors need no copy of this package.
"""

from __future__ import annotations

import io
import math

import numpy as np
import pyarrow as pa

UNREADABLE = "unreadable"
NO_CMI = "no_cmi"


class MissingVariable(Exception):
    """The file opens but holds no array of the requested name."""


def npz_pixels(content: bytes, variable: str = "CMI") -> np.ndarray:
    """Decode a NumPy archive standing in for a NetCDF file.

    Integer arrays are unpacked as ``raw * <var>_scale_factor +
    <var>_add_offset`` (defaults 1 and 0) with ``raw == <var>__FillValue``
    missing; float arrays mark missing pixels with NaN. Returns float64 with
    NaN for missing pixels. Raises MissingVariable when the archive has no
    such array and any other exception when it cannot be read."""
    with np.load(io.BytesIO(content), allow_pickle=False) as z:
        if variable not in z.files:
            raise MissingVariable(variable)
        raw = z[variable]
        if np.issubdtype(raw.dtype, np.integer) or raw.dtype == np.bool_:
            scale = float(z[f"{variable}_scale_factor"].reshape(-1)[0]) if f"{variable}_scale_factor" in z.files else 1.0
            offset = float(z[f"{variable}_add_offset"].reshape(-1)[0]) if f"{variable}_add_offset" in z.files else 0.0
            values = raw.astype(np.float64) * scale + offset
            fill_key = f"{variable}__FillValue"
            if fill_key in z.files:
                values[raw == z[fill_key].reshape(-1)[0]] = np.nan
            return values
        if np.issubdtype(raw.dtype, np.floating):
            return raw.astype(np.float64)
        raise TypeError(f"unsupported pixel type {raw.dtype}")


def netcdf_pixels(content: bytes, variable: str = "CMI") -> np.ndarray:
    """Decode a NetCDF-4 file from memory with the netCDF4 library, which
    applies scale, offset and fill masking; masked pixels become NaN."""
    import netCDF4

    with netCDF4.Dataset("inmemory.nc", memory=content) as ds:
        if variable not in ds.variables:
            raise MissingVariable(variable)
        data = ds.variables[variable][...]
        return np.ma.filled(np.ma.asarray(data).astype(np.float64), np.nan)


#: Number types of the classic NetCDF format by their code; 2 is text.
CLASSIC_TYPES = {1: ">i1", 2: "S1", 3: ">i2", 4: ">i4", 5: ">f4", 6: ">f8", 7: ">u1", 8: ">u2", 9: ">u4", 10: ">i8", 11: ">u8"}
#: What begins the lists of a classic NetCDF header.
DIMENSIONS, VARIABLES, ATTRIBUTES = 10, 11, 12


class ClassicHeader:
    """The header of a classic NetCDF file (versions 1, 2 and 5), read from front to back.

    Raises ValueError where the bytes end early or make no sense."""

    def __init__(self, content: bytes) -> None:
        self.content, self.at = content, 4
        if content[:3] != b"CDF" or content[3:4] not in (b"\x01", b"\x02", b"\x05"):
            raise ValueError("not a classic NetCDF file")
        version = content[3]
        self.count_type, self.place_type = (">u8" if version == 5 else ">u4"), (">u4" if version == 1 else ">u8")
        self.records = self.number(self.count_type)
        self.dimensions = self.list_of(DIMENSIONS, lambda: (self.name(), self.number(self.count_type))[1])
        self.list_of(ATTRIBUTES, self.attribute)
        self.variables = dict(self.list_of(VARIABLES, self.variable))

    def take(self, dtype: str, count: int) -> np.ndarray:
        """The next ``count`` values; they are padded to four bytes."""
        size = np.dtype(dtype).itemsize * count
        if self.at + size > len(self.content):
            raise ValueError("the header is cut off")
        values = np.frombuffer(self.content, dtype, count, self.at)
        self.at += -(-size // 4) * 4
        return values

    def number(self, dtype: str) -> int:
        return int(self.take(dtype, 1)[0])

    def name(self) -> str:
        return self.take("u1", self.number(self.count_type)).tobytes().decode()

    def list_of(self, kind: int, read) -> list:
        found, count = self.number(">u4"), self.number(self.count_type)
        if found != kind and (found or count):
            raise ValueError("a list of another kind was expected")
        return [read() for _ in range(count)]

    def attribute(self) -> tuple[str, np.ndarray]:
        name, kind = self.name(), self.number(">u4")
        return name, self.take(CLASSIC_TYPES[kind], self.number(self.count_type))

    def variable(self) -> tuple[str, tuple]:
        name = self.name()
        shape = [self.dimensions[i] for i in self.take(self.count_type, self.number(self.count_type))]
        attributes = dict(self.list_of(ATTRIBUTES, self.attribute))
        dtype = np.dtype(CLASSIC_TYPES[self.number(">u4")])
        size, begin = self.number(self.count_type), self.number(self.place_type)
        return name, (dtype, shape, attributes, size, begin)

    def values(self, name: str) -> np.ndarray:
        """A variable's stored numbers. Its first dimension may be the record dimension, which has length 0 in the header."""
        dtype, shape, _, _, begin = self.variables[name]
        strides = [dtype.itemsize * math.prod(shape[i + 1 :]) for i in range(len(shape))]
        if shape and shape[0] == 0:
            # The records of all such variables take turns.
            sizes = [size for _, other, _, size, _ in self.variables.values() if other and other[0] == 0]
            shape, strides[0] = [self.records, *shape[1:]], sum(sizes) if len(sizes) > 1 else strides[0]
        return np.ndarray(shape, dtype, self.content, begin, strides)


def classic_netcdf_pixels(content: bytes, variable: str = "CMI") -> np.ndarray:
    """Decode a classic NetCDF file without a NetCDF library.

    A number equal to ``_FillValue``, or NaN, is missing; others are multiplied
    by ``scale_factor`` (1) and added to ``add_offset`` (0). Returns float64
    with NaN for missing pixels."""
    header = ClassicHeader(content)
    if variable not in header.variables:
        raise MissingVariable(variable)
    raw, attributes = header.values(variable), header.variables[variable][2]
    if raw.dtype.kind == "S":
        raise TypeError("text has no pixels")
    single = lambda name, default: float(attributes[name][0]) if name in attributes else default
    values = raw.astype(np.float64) * single("scale_factor", 1.0) + single("add_offset", 0.0)
    if "_FillValue" in attributes:
        values[raw == attributes["_FillValue"][0]] = np.nan
    return values


DECODERS = {"npz": npz_pixels, "netcdf": netcdf_pixels, "classic": classic_netcdf_pixels}


def decode(content, decoder: str, variable: str):
    """(pixels, error): error is None, 'unreadable' or 'no_cmi'."""
    if content is None:
        return None, UNREADABLE
    pixels = DECODERS[decoder]
    try:
        return pixels(content, variable), None
    except MissingVariable:
        return None, NO_CMI
    except ImportError:  # a decoder that isn't installed is no fault of the file
        raise
    except Exception:
        return None, UNREADABLE


def _passthrough(batch: pa.RecordBatch, index: list[int]) -> dict:
    names = [n for n in batch.schema.names if n != "content"]
    idx = pa.array(index, type=pa.int64())
    return {n: batch.column(n).take(idx) for n in names}


def summary_batches(batches, decoder="npz", variable="CMI", threshold=None, quantiles=()):
    """One row per file: error, total/valid pixel counts, sum, min, max in
    float64, optional cold-pixel count below ``threshold`` and optional
    exact quantiles (the value of rank ceil(q*n) among the n valid pixels)."""
    for batch in batches:
        col = batch.column("content")
        out = {k: [] for k in ("error", "total_pixels", "valid_pixels", "sum_value", "min_value", "max_value", "cold_pixels", "quantiles")}
        for i in range(batch.num_rows):
            pixels, err = decode(col[i].as_py(), decoder, variable)
            out["error"].append(err)
            if err is not None:
                for k in ("total_pixels", "valid_pixels", "sum_value", "min_value", "max_value", "cold_pixels", "quantiles"):
                    out[k].append(None)
                continue
            flat = pixels.reshape(-1)
            valid = flat[~np.isnan(flat)]
            n = int(valid.size)
            out["total_pixels"].append(int(flat.size))
            out["valid_pixels"].append(n)
            out["sum_value"].append(float(valid.sum(dtype=np.float64)) if n else None)
            out["min_value"].append(float(valid.min()) if n else None)
            out["max_value"].append(float(valid.max()) if n else None)
            out["cold_pixels"].append(int((valid < threshold).sum()) if threshold is not None else None)
            if quantiles and n:
                ranks = [max(1, math.ceil(q * n)) - 1 for q in quantiles]
                part = np.partition(valid, sorted(set(ranks)))
                out["quantiles"].append([float(part[r]) for r in ranks])
            else:
                out["quantiles"].append(None)
        cols = _passthrough(batch, list(range(batch.num_rows)))
        cols.update(
            error=pa.array(out["error"], pa.string()),
            total_pixels=pa.array(out["total_pixels"], pa.int64()),
            valid_pixels=pa.array(out["valid_pixels"], pa.int64()),
            sum_value=pa.array(out["sum_value"], pa.float64()),
            min_value=pa.array(out["min_value"], pa.float64()),
            max_value=pa.array(out["max_value"], pa.float64()),
            cold_pixels=pa.array(out["cold_pixels"], pa.int64()),
            quantiles=pa.array(out["quantiles"], pa.list_(pa.float64())),
        )
        yield pa.RecordBatch.from_pydict(cols)


def tile_batches(batches, decoder="npz", variable="CMI", grid=4):
    """grid x grid tiles over the last two dimensions (leading ones pooled):
    one row per readable file and tile with valid count, mean and max."""
    for batch in batches:
        col = batch.column("content")
        index, rows = [], {k: [] for k in ("tile_row", "tile_col", "valid_pixels", "mean_value", "max_value")}
        for i in range(batch.num_rows):
            pixels, err = decode(col[i].as_py(), decoder, variable)
            if err is not None:
                continue
            a = pixels.reshape(1, -1) if pixels.ndim < 2 else pixels.reshape(-1, *pixels.shape[-2:])
            h, w = a.shape[-2], a.shape[-1]
            for ti in range(grid):
                r0, r1 = (ti * h) // grid, ((ti + 1) * h) // grid
                for tj in range(grid):
                    c0, c1 = (tj * w) // grid, ((tj + 1) * w) // grid
                    block = a[..., r0:r1, c0:c1].reshape(-1)
                    v = block[~np.isnan(block)]
                    index.append(i)
                    rows["tile_row"].append(ti)
                    rows["tile_col"].append(tj)
                    rows["valid_pixels"].append(int(v.size))
                    rows["mean_value"].append(float(v.sum(dtype=np.float64) / v.size) if v.size else None)
                    rows["max_value"].append(float(v.max()) if v.size else None)
        cols = _passthrough(batch, index)
        cols.update(
            tile_row=pa.array(rows["tile_row"], pa.int32()),
            tile_col=pa.array(rows["tile_col"], pa.int32()),
            valid_pixels=pa.array(rows["valid_pixels"], pa.int64()),
            mean_value=pa.array(rows["mean_value"], pa.float64()),
            max_value=pa.array(rows["max_value"], pa.float64()),
        )
        yield pa.RecordBatch.from_pydict(cols)


def histogram_batches(batches, decoder="npz", variable="CMI"):
    """Per readable file, pixel counts per bin of width ``bin_width`` (a
    column of the input); bin_lower = floor(v / width) * width."""
    for batch in batches:
        col = batch.column("content")
        widths = batch.column("bin_width")
        index, lowers, counts = [], [], []
        for i in range(batch.num_rows):
            width = widths[i].as_py()
            if width is None:
                continue
            pixels, err = decode(col[i].as_py(), decoder, variable)
            if err is not None:
                continue
            flat = pixels.reshape(-1)
            v = flat[~np.isnan(flat)]
            if not v.size:
                continue
            bins, n = np.unique(np.floor(v / width) * width, return_counts=True)
            index.extend([i] * len(bins))
            lowers.extend(bins.tolist())
            counts.extend(n.tolist())
        cols = _passthrough(batch, index)
        cols.update(bin_lower=pa.array(lowers, pa.float64()), pixel_count=pa.array(counts, pa.int64()))
        yield pa.RecordBatch.from_pydict(cols)
