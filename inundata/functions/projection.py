"""Geographic <-> UTM coordinates as Spark SQL expressions.

Transverse Mercator by the Krüger series to fourth order in n (Karney 2011,
"Transverse Mercator with an accuracy of a few nanometers"), which is far
below a millimetre inside a UTM zone. The formulas are emitted as SQL text so
the same code serves plain columns and the lambda variables of higher-order
functions over vertex arrays; everything stays inside generated JVM code.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TransverseMercator:
    """A transverse Mercator zone on an ellipsoid."""

    a: float = 6378137.0                 # GRS80 semi-major axis, metres
    inv_f: float = 298.257222101         # GRS80 inverse flattening
    lon0: float = -51.0                  # central meridian, degrees
    k0: float = 0.9996                   # scale on the central meridian
    false_easting: float = 500000.0
    false_northing: float = 10000000.0   # southern hemisphere

    @property
    def _n(self) -> float:
        f = 1.0 / self.inv_f
        return f / (2.0 - f)

    @property
    def _e(self) -> float:
        f = 1.0 / self.inv_f
        return math.sqrt(f * (2.0 - f))

    @property
    def _ka(self) -> float:
        n = self._n
        big_a = self.a / (1.0 + n) * (1.0 + n * n / 4.0 + n ** 4 / 64.0)
        return self.k0 * big_a

    # Series coefficients to fourth order in n (Karney 2011, eqs. 35-36).
    @property
    def _alpha(self) -> tuple[float, ...]:
        n = self._n
        return (n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16 + 41 * n ** 4 / 180,
                13 * n ** 2 / 48 - 3 * n ** 3 / 5 + 557 * n ** 4 / 1440,
                61 * n ** 3 / 240 - 103 * n ** 4 / 140,
                49561 * n ** 4 / 161280)

    @property
    def _beta(self) -> tuple[float, ...]:
        n = self._n
        return (n / 2 - 2 * n ** 2 / 3 + 37 * n ** 3 / 96 - n ** 4 / 360,
                n ** 2 / 48 + n ** 3 / 15 - 437 * n ** 4 / 1440,
                17 * n ** 3 / 480 - 37 * n ** 4 / 840,
                4397 * n ** 4 / 161280)

    @property
    def _delta(self) -> tuple[float, ...]:
        n = self._n
        return (2 * n - 2 * n ** 2 / 3 - 2 * n ** 3 + 116 * n ** 4 / 45,
                7 * n ** 2 / 3 - 8 * n ** 3 / 5 - 227 * n ** 4 / 45,
                56 * n ** 3 / 15 - 136 * n ** 4 / 35,
                4279 * n ** 4 / 630)

    # -- SQL text builders ---------------------------------------------------
    def conformal_sql(self, lon: str, lat: str) -> tuple[str, str]:
        """(xi', eta'): the conformal sphere coordinates of a lon/lat pair."""
        e = repr(self._e)
        sin_phi = f"sin(radians({lat}))"
        lam = f"radians(({lon}) - ({self.lon0!r}))"
        t = f"sinh(atanh({sin_phi}) - {e} * atanh({e} * {sin_phi}))"
        xi = f"atan2({t}, cos({lam}))"
        eta = f"atanh(sin({lam}) / sqrt(1D + power({t}, 2)))"
        return xi, eta

    def planar_sql(self, xi: str, eta: str) -> tuple[str, str]:
        """(x, y) from conformal coordinates."""
        sx = " + ".join(f"{al!r} * cos({2 * j}D * {xi}) * sinh({2 * j}D * {eta})"
                        for j, al in enumerate(self._alpha, start=1))
        sy = " + ".join(f"{al!r} * sin({2 * j}D * {xi}) * cosh({2 * j}D * {eta})"
                        for j, al in enumerate(self._alpha, start=1))
        x = f"({self.false_easting!r} + {self._ka!r} * ({eta} + {sx}))"
        y = f"({self.false_northing!r} + {self._ka!r} * ({xi} + {sy}))"
        return x, y

    def forward_sql(self, lon: str, lat: str) -> tuple[str, str]:
        return self.planar_sql(*self.conformal_sql(lon, lat))

    def inverse_sql(self, x: str, y: str) -> tuple[str, str]:
        """(lon, lat) in degrees from metric x, y."""
        xi = f"((({y}) - {self.false_northing!r}) / {self._ka!r})"
        eta = f"((({x}) - {self.false_easting!r}) / {self._ka!r})"
        xi_p = xi + "".join(f" - {b!r} * sin({2 * j}D * {xi}) * cosh({2 * j}D * {eta})"
                            for j, b in enumerate(self._beta, start=1))
        eta_p = eta + "".join(f" - {b!r} * cos({2 * j}D * {xi}) * sinh({2 * j}D * {eta})"
                              for j, b in enumerate(self._beta, start=1))
        chi = f"asin(sin({xi_p}) / cosh({eta_p}))"
        phi = chi + "".join(f" + {d!r} * sin({2 * j}D * {chi})"
                            for j, d in enumerate(self._delta, start=1))
        lam = f"atan2(sinh({eta_p}), cos({xi_p}))"
        return f"({self.lon0!r} + degrees({lam}))", f"degrees({phi})"

    # -- Column helpers ------------------------------------------------------
    def forward(self, lon: str, lat: str) -> tuple[Column, Column]:
        """x, y columns (metres) from lon/lat columns (degrees), given by name."""
        x, y = self.forward_sql(_q(lon), _q(lat))
        return F.expr(x), F.expr(y)

    def inverse(self, x: str, y: str) -> tuple[Column, Column]:
        """lon, lat columns (degrees) from x, y columns (metres), given by name."""
        lon, lat = self.inverse_sql(_q(x), _q(y))
        return F.expr(lon), F.expr(lat)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


UTM22S = TransverseMercator()
