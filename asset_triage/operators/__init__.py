"""DataFrame transformations that turn raw readings and inventories into the asset ranking."""
