"""The standard normal law as Spark column expressions.

Spark has no ``erf``, so the distribution function and its inverse are written
as rational approximations that stay JVM-side:

* ``norm_cdf``: Hart's algorithm 5666 in the form published by G. West,
  "Better approximations to cumulative normal functions" (2005); double accuracy.
* ``norm_ppf``: Wichura's algorithm AS 241 (PPND16, Applied Statistics, 1988).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hart 5666, numerator coefficients in ascending powers of |x|.
HART_NUM = [220.206867912376, 221.213596169931, 112.079291497871, 33.912866078383,
            6.37396220353165, 0.700383064443688, 3.52624965998911e-02]
# Hart 5666, denominator coefficients in ascending powers of |x|.
HART_DEN = [440.413735824752, 793.826512519948, 637.333633378831, 296.564248779674,
            86.7807322029461, 16.064177579207, 1.75566716318264, 8.83883476483184e-02]

# AS 241 coefficients in ascending powers: central region |p - 0.5| <= 0.425.
AS241_A = [3.3871328727963666080e0, 1.3314166789178437745e+2, 1.9715909503065514427e+3,
           1.3731693765509461125e+4, 4.5921953931549871457e+4, 6.7265770927008700853e+4,
           3.3430575583588128105e+4, 2.5090809287301226727e+3]
AS241_B = [1.0, 4.2313330701600911252e+1, 6.8718700749205790830e+2, 5.3941960214247511077e+3,
           2.1213794301586595867e+4, 3.9307895800092710610e+4, 2.8729085735721942674e+4,
           5.2264952788528545610e+3]
# AS 241, intermediate tail region r <= 5.
AS241_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
           3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
           2.27238449892691845833e-2, 7.74545014278341407640e-4]
AS241_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
           1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
           1.05075007164441684324e-9]
# AS 241, far tail r > 5.
AS241_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
           2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
           2.71155556874348757815e-5, 2.01033439929228813265e-7]
AS241_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
           7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
           2.04426310338993978564e-15]

SQRT_2PI = math.sqrt(2.0 * math.pi)


def poly(x: Column, coeffs: list[float]) -> Column:
    """Polynomial with coefficients in ascending powers, by Horner's rule."""
    acc = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def norm_pdf(x: Column) -> Column:
    return F.exp(-(x * x) / 2.0) / F.lit(SQRT_2PI)


def norm_cdf(x: Column) -> Column:
    """P(Z <= x) for a standard normal Z."""
    ax = F.abs(x)
    e = F.exp(-(ax * ax) / 2.0)
    near = e * poly(ax, HART_NUM) / poly(ax, HART_DEN)
    cont = ax + F.lit(0.65)
    for k in (4.0, 3.0, 2.0, 1.0):
        cont = ax + F.lit(k) / cont
    far = e / cont / F.lit(2.506628274631)
    lower_tail = F.when(ax > 37.0, F.lit(0.0)).when(ax < 7.07106781186547, near).otherwise(far)
    return F.when(x.isNull(), F.lit(None).cast("double")) \
        .when(x > 0, F.lit(1.0) - lower_tail).otherwise(lower_tail)


def norm_ppf(p: Column) -> Column:
    """Inverse of ``norm_cdf`` for 0 < p < 1 (NULL outside)."""
    q = p - 0.5
    r_c = F.lit(0.180625) - q * q
    central = q * poly(r_c, AS241_A) / poly(r_c, AS241_B)
    r = F.sqrt(-F.log(F.least(p, F.lit(1.0) - p)))
    mid = poly(r - 1.6, AS241_C) / poly(r - 1.6, AS241_D)
    far = poly(r - 5.0, AS241_E) / poly(r - 5.0, AS241_F)
    tail = F.when(r <= 5.0, mid).otherwise(far)
    signed_tail = F.when(q < 0, -tail).otherwise(tail)
    return F.when((p <= 0) | (p >= 1) | p.isNull(), F.lit(None).cast("double")) \
        .when(F.abs(q) <= 0.425, central).otherwise(signed_tail)
