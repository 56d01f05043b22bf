"""Transforms that convert each client's raw rows into daily facts and rejected rows."""

from collections.abc import Mapping
from dataclasses import replace
from types import MappingProxyType

from airtally.feeds import ads, alpha, beta, gamma
from airtally.feeds.transform import Transform
from airtally.schemas import AD_CLIENT
from airtally.specs import FeedSpec

TRANSFORMS: Mapping[str, Transform] = MappingProxyType(
    {
        "alpha": alpha.TRANSFORM,
        "beta": beta.TRANSFORM,
        "gamma": gamma.TRANSFORM,
        AD_CLIENT: ads.TRANSFORM,
    }
)


def get_transform(
    spec: FeedSpec, transforms: Mapping[str, Transform] = TRANSFORMS
) -> Transform:
    """Return the transform named in `spec` with the client's options applied. Pass `transforms` to use custom ones."""
    if spec.transform_name not in transforms:
        raise ValueError(
            f"Client {spec.client_id!r} names the unknown transform {spec.transform_name!r}"
        )
    return replace(transforms[spec.transform_name], options=spec.options)
