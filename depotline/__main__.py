import sys

from depotline.cli import main

sys.exit(main())
