"""Exact spatial joins on the sphere, implemented as equi-joins.

*Assets* have `asset_index`, `asset_latitude` and `asset_longitude`. *Points* have `latitude` and
`longitude`. Most areas need only a single join keyed on grid cell (`cells`). Areas too dense
for that, and searches without a radius, use a hierarchical bounding-box search instead (`boxes`).
Searches against two asset sets at once group points and assets by spatial tile (`tiles`).
"""
