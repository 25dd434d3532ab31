"""Spherical geometry on NumPy arrays, for use inside tasks. Coordinates are in degrees."""

import numpy as np

from blotter.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Unit-vector dot products within this tolerance may differ only by floating-point error.
_NEAR_TIE_TOLERANCE = 1e-14


def unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Convert coordinates to unit vectors, with x, y and z along the last axis."""
    lat_rad = np.radians(lat)
    lon_rad = np.radians(lon)
    cos_lat = np.cos(lat_rad)
    return np.stack(
        [cos_lat * np.cos(lon_rad), cos_lat * np.sin(lon_rad), np.sin(lat_rad)], axis=-1
    )


def nearest_index(
    lat: np.ndarray, lon: np.ndarray, site_lat: np.ndarray, site_lon: np.ndarray
) -> np.ndarray:
    """Return the index of each point's nearest site, breaking ties by lowest index.

    A single matrix product resolves nearly all points. Near ties fall back to the haversine formula.
    """
    dot_products = unit_vectors(lat, lon) @ unit_vectors(site_lat, site_lon).T
    point_idx = np.arange(len(lat))
    nearest_idx = dot_products.argmax(axis=1)
    max_dot = dot_products[point_idx, nearest_idx]
    dot_products[point_idx, nearest_idx] = -np.inf
    is_near_tie = (
        max_dot - dot_products[point_idx, dot_products.argmax(axis=1)]
        <= _NEAR_TIE_TOLERANCE
    )

    lat, lon = lat[is_near_tie, None], lon[is_near_tie, None]
    cos_lat_product = np.cos(np.radians(lat)) * np.cos(np.radians(site_lat))
    hav_lat, hav_lon = (
        np.sin(np.radians(delta) / 2) ** 2 for delta in (site_lat - lat, site_lon - lon)
    )
    nearest_idx[is_near_tie] = (hav_lat + cos_lat_product * hav_lon).argmin(axis=1)
    return nearest_idx
