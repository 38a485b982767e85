"""The NetCDF decoder against a stand-in for the netCDF4 library."""

import sys
import types

import numpy as np
import pytest

from stormlake.operators.raster_kernels import NO_CMI, UNREADABLE, decode


class _Dataset:
    """Made-up files: the content names what opening it gives."""

    def __init__(self, name, memory):
        if memory == b"damaged":
            raise OSError("NetCDF: Unknown file format")
        pixels = np.ma.masked_array(np.array([[1.5, 2.5], [9.0, 4.0]], np.float32), [[False, False], [True, False]])
        self.variables = {"CMI": pixels} if memory == b"image" else {"DQF": pixels}

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


@pytest.fixture()
def library(monkeypatch):
    monkeypatch.setitem(sys.modules, "netCDF4", types.SimpleNamespace(Dataset=_Dataset))


def test_masked_pixels_are_missing(library):
    pixels, error = decode(b"image", "netcdf", "CMI")
    assert error is None
    assert pixels.dtype == np.float64
    np.testing.assert_array_equal(pixels, [[1.5, 2.5], [np.nan, 4.0]])


def test_faults_of_a_file_are_reported(library):
    assert decode(b"other variable", "netcdf", "CMI") == (None, NO_CMI)
    assert decode(b"damaged", "netcdf", "CMI") == (None, UNREADABLE)


def test_a_missing_library_is_no_fault_of_the_file(monkeypatch):
    monkeypatch.setitem(sys.modules, "netCDF4", None)
    with pytest.raises(ImportError):
        decode(b"image", "netcdf", "CMI")
