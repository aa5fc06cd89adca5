"""Force-directed layout of the full graph.

Linked vertices attract, all vertices repel each other in proportion to their degrees, and gravity
keeps disconnected components in view. Instead of computing repulsion pairwise, the particle-mesh
method aggregates vertices into a fixed-size grid and applies that grid's force field to each one.
An iteration therefore costs one pass over the links. Tasks represent positions as complex numbers x + iy.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brocante.functions.columns import uniform_hash
from brocante.graph.blocks import Block, block_graph
from brocante.session import in_own_session

AXES = ("x", "y")
GRID_SIZE = 64

# Fraction of the distance to its neighbors' centroid that a vertex moves per iteration, and the
# equivalent factor for repulsion. Repulsion is kept low to avoid overshooting in dense cells.
ATTRACTION = 0.6
REPULSION = 0.25
# Maximum displacement from repulsion in the first iteration; it decays linearly after that.
TEMPERATURE = 0.3


@in_own_session
def force_layout(links: DataFrame, steps: int = 20, seed: int = 42) -> DataFrame:
    """Return each vertex's ``degree`` and its ``x`` and ``y`` coordinates, both in [-1, 1]."""
    initial_coords = [
        uniform_hash(F.lit(seed), F.lit(axis), "id") * 2 - 1 for axis in AXES
    ]
    with block_graph(links) as graph:
        positions = graph.mapped(
            graph.state_of(*initial_coords), lambda coords: coords[0] + 1j * coords[1]
        )
        for step in range(steps):
            attracted = graph.step(
                positions, _apply_attraction, report=_compute_cell_moments
            )
            grid = graph.totals(attracted, 3 * GRID_SIZE * GRID_SIZE).reshape(3, -1)
            positions = graph.mapped(
                attracted,
                partial(
                    _apply_repulsion,
                    *_compute_repulsion_field(grid),
                    TEMPERATURE * (1 - step / (2 * steps)),
                ),
            )
        return graph.rows(
            graph.mapped(
                positions, lambda points: np.stack([points.real, points.imag])
            ),
            *AXES,
        )


def _apply_attraction(block: Block) -> np.ndarray:
    """Move each vertex towards the centroid of its neighbors."""
    centroids = np.divide(
        block.neighbor_sums(),
        block.degrees,
        out=block.values.copy(),
        where=block.degrees > 0,
    )
    return block.values + ATTRACTION * (centroids - block.values)


def _get_cell_indices(places: np.ndarray) -> np.ndarray:
    column, row = (
        np.clip(((coord + 1) * GRID_SIZE / 2).astype(int), 0, GRID_SIZE - 1)
        for coord in (places.real, places.imag)
    )
    return column * GRID_SIZE + row


def _compute_cell_moments(block: Block, places: np.ndarray) -> np.ndarray:
    """Return the block's mass per grid cell, followed by its first moments along x and y."""
    cells = _get_cell_indices(places)
    masses = block.degrees + 1.0
    return np.concatenate(
        [
            np.bincount(cells, masses * factor, GRID_SIZE * GRID_SIZE)
            for factor in (1, places.real, places.imag)
        ]
    )


def _apply_repulsion(
    densities: np.ndarray,
    centers: np.ndarray,
    field: np.ndarray,
    limit: float,
    places: np.ndarray,
) -> np.ndarray:
    """Apply repulsion and gravity to each position, capping the displacement at ``limit``."""
    cells = _get_cell_indices(places)
    forces = REPULSION * (
        field[cells] + densities[cells] * (places - centers[cells]) - places
    )
    new_positions = places + limit / np.maximum(np.abs(forces), limit) * forces
    return np.clip(new_positions.real, -1, 1) + 1j * np.clip(new_positions.imag, -1, 1)


def _compute_repulsion_field(
    grid: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each cell's density, center of mass and repulsion from all other cells.

    ``grid`` holds the masses and moments of `GRID_SIZE` squared cells, regardless of graph size.
    Masses are normalized so that a uniform unit disc has density 1 and exactly balances gravity.
    """
    masses = grid[0] / max(grid[0].sum(), 1)
    cell_size = 2 / GRID_SIZE
    centers = (grid[1] + 1j * grid[2]) / np.maximum(grid[0], 1)

    offsets = np.fft.fftfreq(2 * GRID_SIZE, 1 / (2 * GRID_SIZE)) * cell_size
    deltas = offsets[:, None] + 1j * offsets[None, :]
    kernel = np.divide(
        deltas, np.abs(deltas) ** 2, out=np.zeros_like(deltas), where=deltas != 0
    )
    spectrum = np.fft.fft2(
        masses.reshape(GRID_SIZE, GRID_SIZE), kernel.shape
    ) * np.fft.fft2(kernel)
    return (
        masses * np.pi / cell_size**2,
        centers,
        np.fft.ifft2(spectrum)[:GRID_SIZE, :GRID_SIZE].ravel(),
    )
