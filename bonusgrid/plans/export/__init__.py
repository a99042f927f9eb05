"""Export calculated bonuses as German price sheets."""
